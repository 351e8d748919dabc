"""Cut texts into the slices that byte-pair merging works on, without a regex engine.

The cuts are those of the byte-level BPE split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A text becomes an array of code point classes. Whether an apostrophe opens a contraction
depends on what came before it, so each class is a transition function over six states.
Composing functions is associative: a scan composes ever longer windows, and a position is
settled as soon as its window's function is constant. All other cuts follow from the
classes of neighbouring code points.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

BREAK, SPACE, WHITE, NUMBER, OTHER, APOSTROPHE, LETTER, ENDS_PAIR, NEEDS_E, LETTER_E, LETTER_L = range(11)
OPEN, CLOSED, QUOTED, QUOTED_RV, QUOTED_L, CONTRACTED = range(6)

#: Code points with the White_Space property, besides U+0020.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    categories = "".join(map(unicodedata.category, map(chr, range(0x110000))))  # two letters each
    major = np.frombuffer(categories.encode(), np.uint8)[::2]
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = NUMBER
    classes[WHITE_SPACE] = WHITE
    classes[ord(" ")] = SPACE
    classes[ord("'")] = APOSTROPHE
    classes[[ord(c) for c in "stmd"]] = ENDS_PAIR
    classes[[ord(c) for c in "rv"]] = NEEDS_E
    classes[ord("e")] = LETTER_E
    classes[ord("l")] = LETTER_L
    return classes


def _next_state(state: int, kind: int) -> int:
    if kind in (SPACE, OTHER):
        return CLOSED
    if kind == APOSTROPHE:
        return CLOSED if state in (CLOSED, QUOTED) else QUOTED
    if state == QUOTED:
        return {ENDS_PAIR: CONTRACTED, NEEDS_E: QUOTED_RV, LETTER_L: QUOTED_L}.get(kind, OPEN)
    if (state, kind) in ((QUOTED_RV, LETTER_E), (QUOTED_L, LETTER_L)):
        return CONTRACTED
    return OPEN


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The function of each class, the composition table, and each function's constant value (-1: none)."""
    found = {}
    for kind in range(11):
        found.setdefault(tuple(_next_state(s, kind) for s in range(6)), len(found))
    of_class = np.array([found[tuple(_next_state(s, k) for s in range(6))] for k in range(11)], np.uint8)
    queue = list(found)
    for f in queue:
        for g in list(found):
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in found:
                    found[h] = len(found)
                    queue.append(h)
    names = list(found)
    table = np.array([[found[tuple(g[s] for s in f)] for g in names] for f in names], np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in names], np.int8)
    return of_class, table, constant


def _contraction_ends(classes: np.ndarray) -> np.ndarray:
    """Positions of the last letter of each contraction. ``classes`` starts with a BREAK."""
    of_class, table, constant = _functions()
    composed = of_class[classes]
    window, open_at = 1, np.flatnonzero(constant[composed] < 0)
    while open_at.size:
        composed[open_at] = table[composed[open_at - window], composed[open_at]]
        open_at = open_at[constant[composed[open_at]] < 0]
        window *= 2
    return np.flatnonzero(constant[composed] == CONTRACTED)


_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    first = lambda x: np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x, np.uint64))])
    return first(_BASE), first(pow(_BASE, -1, 1 << 64))


def slice_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice, from running sums over the whole text."""
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    power, inverse = _powers(1 << (len(points) - 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * power[: len(points)])])
    return (sums[ends] - sums[starts]) * inverse[starts]


def slice_bounds(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(joined text, its code points, slice starts, slice ends, number of slices of each text).

    Starts and ends are code point positions in the joined text.
    """
    joined = "\0" + "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = code_point_classes()[points]
    breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    classes[0] = BREAK
    classes[breaks] = BREAK

    group = np.minimum(classes, LETTER)
    group[group == APOSTROPHE] = OTHER
    white = (group == SPACE) | (group == WHITE)
    starts = np.ones(len(group), bool)
    before, here = group[:-1], group[1:]
    starts[1:] = (before != here) & (before != SPACE)
    # A run of white space starts once, and its last character stands apart when text follows.
    starts[1:][white[1:] & white[:-1]] = False
    starts[:-1][white[:-1] & ~white[1:] & (here != BREAK)] = True
    starts[breaks] = True

    ends = _contraction_ends(classes)
    starts[ends] = False
    starts[ends[classes[ends] != ENDS_PAIR] - 1] = False
    starts[ends + 1] = True

    at = np.flatnonzero(starts)
    token = classes[at] != BREAK
    first = at[token]
    last = np.append(at[1:], len(group))[token]
    counts = np.diff(np.searchsorted(first, breaks), prepend=0)
    return joined, points, first, last, counts
