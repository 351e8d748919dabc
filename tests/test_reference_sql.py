"""Each job with a reference statement returns the same rows as DuckDB over the same tables."""

import pytest

from candlewick.plans import catalog

from .frames import assert_same, duckdb_result

NAMES = sorted(p.stem for p in catalog.SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    actual = catalog.job(name)(spark, sf001).toPandas()
    expected = duckdb_result(sf001, catalog.reference_sql(name))
    assert_same(actual, expected)
