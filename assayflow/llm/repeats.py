"""Periodic runs in texts, found word by word with an enhanced suffix array.

A run is a longest stretch in which every word equals the one ``period`` places before.
Its last square (a part that occurs twice in a row) is branching: the two halves are
suffixes that agree for exactly one period, so they lie in different children of an LCP
interval of that depth. For every interval, the suffixes of the smaller child look up
whether the suffix one depth before or behind them lies in the other child, by its rank.
Squares found so are rotated to the left as far as words agree, which gives the runs.

All texts of a batch share one suffix array. Words are numbered per text, so that texts
never compare equal and copies cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from assayflow.llm.corpus import split_words
from assayflow.session import ship_package

#: Times a run repeats its period at least, and its smallest length in words.
MIN_EXPONENT = 4
MIN_WORDS = 6
#: Words that share a suffix array; a longer text has one of its own.
WORDS_AT_ONCE = 1 << 19

RUN = "struct<start:long,length:long,period:long>"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, ranks and LCP array of ``codes``, by prefix doubling.

    The last code must be unique. ``lcp[j]`` is how many words the suffixes at places j-1
    and j share.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable").astype(np.int32)
    place = np.arange(n, dtype=np.int32)
    rank = np.empty(n, np.int32)
    new = np.r_[True, codes[order[1:]] != codes[order[:-1]]]
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    levels, length = [rank.copy()], 1
    # Places in groups of suffixes that are still equal.
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))
    while len(open_):
        suffix = order[open_]
        key = rank[suffix].astype(np.int64) * n + rank[suffix + length]
        by_key = np.argsort(key, kind="stable")
        suffix, key = suffix[by_key], key[by_key]
        order[open_] = suffix
        new = np.r_[True, key[1:] != key[:-1]]
        rank[suffix] = np.maximum.accumulate(np.where(new, open_, 0))
        levels.append(rank.copy())
        open_ = open_[~(new & np.r_[new[1:], True])]
        length *= 2
    return order, rank, _common_prefixes(order, levels)


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that neighbours of the suffix array share, from ranks by the first 1, 2, 4, ... words."""
    lcp = np.zeros(len(order), np.int32)
    alive, shared = np.arange(1, len(order)), []
    for rank in levels:
        alive = alive[rank[order[alive - 1]] == rank[order[alive]]]
        shared.append(alive)
    for k in range(len(levels) - 1, -1, -1):
        at = shared[k]
        same = levels[k][order[at - 1] + lcp[at]] == levels[k][order[at] + lcp[at]]
        lcp[at] += same.astype(np.int32) << k
    return lcp


def _reach(lcp: np.ndarray, strict: bool) -> np.ndarray:
    """For every place, the nearest one before it with a smaller (or equal, unless ``strict``) value."""
    before = np.maximum(np.arange(-1, len(lcp) - 1), 0)
    open_ = np.flatnonzero(lcp > 0)
    while len(open_):
        there = lcp[before[open_]]
        open_ = open_[there >= lcp[open_] if strict else there > lcp[open_]]
        before[open_] = before[before[open_]]
    return before


def branching_squares(codes: np.ndarray, min_copies: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of all squares whose halves are followed by different words.

    Squares whose half occurs fewer than ``min_copies`` times may be left out.
    """
    order, rank, lcp = suffix_order(codes)
    # The split before place j parts [first, j) from [j, last), which share lcp[j] words.
    first = _reach(lcp, strict=False)
    last = len(lcp) - _reach(np.r_[0, lcp[:0:-1]], strict=True)[::-1]
    last = np.r_[last[-1:], last[:-1]]
    split = np.flatnonzero((lcp > 0) & (last - first >= min_copies))
    first, last, depth = first[split], last[split], lcp[split]
    left = split - first <= last - split
    start, stop = np.where(left, first, split), np.where(left, split, last)
    other, other_stop = np.where(left, split, first), np.where(left, last, split)
    size = stop - start
    of = np.repeat(np.arange(len(size)), size)
    suffix = order[np.arange(len(of)) + np.repeat(start - (np.cumsum(size) - size), size)].astype(np.int64)
    depth, other, other_stop = depth[of], other[of], other_stop[of]
    behind = rank[suffix + depth]
    before = rank[np.maximum(suffix - depth, 0)]
    is_first = (behind >= other) & (behind < other_stop)
    is_second = (before >= other) & (before < other_stop) & (suffix >= depth)
    return np.r_[suffix[is_first], suffix[is_second] - depth[is_second]], np.r_[depth[is_first], depth[is_second]].astype(np.int64)


def runs(codes: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period. Text ends in ``codes`` are unique."""
    start, period = branching_squares(codes, min_exponent)
    # A long enough run goes on to the left of its last square: look at both ends of that part.
    more = np.maximum(np.maximum(min_exponent * period, min_words) - 2 * period, 0)
    near, far = start - np.minimum(more, 1), np.maximum(start - more, 0)
    kept = np.flatnonzero((start >= more) & (codes[near] == codes[near + period]) & (codes[far] == codes[far + period]))
    stop = start[kept] + 2 * period[kept]
    by_stop = np.lexsort((period[kept], stop))
    found, last_stop, covered = [], -1, 0
    for begin, end, p in zip(start[kept][by_stop].tolist(), stop[by_stop].tolist(), period[kept][by_stop].tolist()):
        # Inside a run with the same end, a longer square only repeats the shorter period.
        if end == last_stop and 2 * p <= covered:
            continue
        length = end - _rotated(codes, begin, p)
        last_stop, covered = end, length
        if length >= max(min_words, min_exponent * p):
            found.append((end - length, length, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _rotated(codes: np.ndarray, start: int, period: int) -> int:
    """How far to the left the square at ``start`` can move, word by word."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return 0


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about WORDS_AT_ONCE words."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + WORDS_AT_ONCE, "right")) - 1)
        yield a, b
        a = b


def text_runs(words: pa.Array, offsets: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, with starts counted in its words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
    for a, b in _chunks(offsets):
        begin = offsets[a:b + 1] - offsets[a]
        n = int(begin[-1])
        code = words.slice(offsets[a], n).dictionary_encode().indices.to_numpy()
        text = np.repeat(np.arange(b - a), np.diff(begin))
        # A word's number is made of its text's and its own; one more number ends each text.
        numbers = np.empty(n + b - a, np.int64)
        numbers[np.arange(n) + text] = text * (n + 1) + code
        ends = begin[1:] + np.arange(b - a)
        numbers[ends] = np.arange(1, b - a + 1) * (n + 1) - 1
        for start, length, period in runs(numbers, min_exponent, min_words):
            at = int(np.searchsorted(ends, start))
            found[a + at].append((start - int(begin[at]) - at, length, period))
    return found


def collapse_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the periodic runs of every text, and the text without their repetitions.

    Words are stretches without ASCII white space. A run counts if it has ``min_words``
    words and ``min_exponent`` times its smallest period. Returns per row of ``docs``:
    ``doc_id``, ``runs`` (start, length and period in words, by start, then period),
    ``strongest`` (the run with the largest length / period, ties to the smaller start,
    then period; null without runs) and ``collapsed``, the words joined by one space, each
    run cut to its first period. Null texts count as empty. Other columns are dropped.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = split_words(batch.column(1))
            found = text_runs(words, offsets, min_exponent, min_words)
            kept = np.ones(len(words), bool)
            for begin, of_text in zip(offsets.tolist(), found):
                for start, length, period in of_text:
                    kept[begin + start + period:begin + start + length] = False
            left = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][offsets].astype(np.int32), words.filter(pa.array(kept)))
            as_row = lambda r: dict(zip(("start", "length", "period"), r))
            strongest = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if r else None for r in found]
            row = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[as_row(x) for x in r] for r in found], pa.list_(row)),
                pa.array([r and as_row(r) for r in strongest], row),
                pc.binary_join(left, " "),
            ], ["doc_id", "runs", "strongest", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
