"""Look up a ready-made job by name across the plan modules."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from candlewick.plans import feeds, history, jobs, klines, messages, result_topics, topics, trades

MODULES = [trades, topics, klines, feeds, messages, jobs, result_topics, history]
SQL_DIR = Path(__file__).resolve().parent / "sql"


def job(name: str) -> Callable:
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states what job ``name`` returns, when there is one."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None
