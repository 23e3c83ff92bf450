"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Documents with few differing fingerprint bits are linked, and everything reachable over
links is one group. Equal fingerprints collapse first. Two fingerprints that differ in at
most k of 64 bits agree on some ``exact`` of ``exact + k`` bit blocks, so they meet under
the key of those blocks. There, a table of distances to reference fingerprints discards
a pair when any of its distances differ by more than k, which by the triangle inequality
loses no link; the survivors' bits are compared. A key's task returns links that connect
its fingerprints, not all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.components import connected_components
from assayflow.session import cut_lineage, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that near fingerprints share; one more makes keys longer and repeats rows more often.
EXACT_BLOCKS = 2
PIVOTS = 16
SEED = 42
#: Keys with at most so many fingerprints are compared lag by lag, larger ones group by group.
SMALL_KEY = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a whole text.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set if more
    than half of the shingles' XXH64 values have it. Fewer words than a shingle make one
    shingle; without words the fingerprint is 0.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    n = max(1, len(tokens) - words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[len(tokens) - n:].tolist()
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(h[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for every row of ``docs``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).astype(np.int64))

    return docs.select("doc_id", compute("text").alias("fp"))


def block_masks(max_bits: int, exact: int) -> list[int]:
    """Masks that keep ``exact`` of ``exact + max_bits`` blocks of a fingerprint, in every choice."""
    edges = np.linspace(0, 64, exact + max_bits + 1).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in itertools.combinations(blocks, exact)]


def reference_fingerprints(count: int) -> np.ndarray:
    """Fixed pseudo-random fingerprints that distances are measured to."""
    return np.random.default_rng(SEED).integers(0, 1 << 64, count, dtype=np.uint64)


def near_pairs(fp: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which index pairs (a, b) differ in at most ``max_bits``: pivot table first, then bits."""
    near = np.ones(len(a), bool)
    for distances in table:
        kept = np.flatnonzero(near)
        near[kept] = np.abs(distances[a[kept]] - distances[b[kept]]) <= max_bits
    kept = np.flatnonzero(near)
    near[kept] = np.bitwise_count(fp[a[kept]] ^ fp[b[kept]]) <= max_bits
    return near


def key_links(key: np.ndarray, fp: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal keys that connect all that are near.

    ``key`` is sorted. Fingerprints of a key are distinct.
    """
    table = [np.bitwise_count(fp ^ p).astype(np.int8) for p in pivots]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[first, len(key)])
    out_a, out_b = [], []
    small = np.repeat(size <= SMALL_KEY, size)
    for lag in range(1, min(SMALL_KEY, int(size.max(initial=0)))):
        a = np.flatnonzero(small[:-lag] & (key[lag:] == key[:-lag]))
        near = near_pairs(fp, table, a, a + lag, max_bits)
        out_a.append(fp[a[near]])
        out_b.append(fp[a[near] + lag])
    for start, n in zip(first[size > SMALL_KEY], size[size > SMALL_KEY]):
        a, b = _spanning_links(fp[start:start + n], [t[start:start + n] for t in table], max_bits)
        out_a.append(a)
        out_b.append(b)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *out_a]), np.concatenate([none, *out_b])


def _spanning_links(fp: np.ndarray, table: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A link for every fingerprint that joins a group, found group by group.

    Each fingerprint is compared with those that no group has taken yet, so a large
    group of near copies is used up after a few comparisons.
    """
    left = np.arange(len(fp))
    out_a, out_b = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = near_pairs(fp, table, np.full(len(left), x), left, max_bits)
            found = left[near]
            out_a.append(np.full(len(found), fp[x]))
            out_b.append(fp[found])
            queue.extend(found.tolist())
            left = left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *out_a]), np.concatenate([none, *out_b])


def links(distinct: DataFrame, max_bits: int = MAX_BITS, exact: int = EXACT_BLOCKS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``fp`` within ``max_bits``."""
    masks = [int(np.uint64(m).astype(np.int64)) for m in block_masks(max_bits, exact)]
    keys = F.array(*(F.struct(F.lit(i).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks)))
    keyed = distinct.select("fp", F.explode(keys).alias("_")).select(F.xxhash64("_.k", "_.v").alias("key"), "fp")
    pivots = reference_fingerprints(PIVOTS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                key, fp = (c.to_numpy() for c in batch.columns)
                held = np.r_[held[0], key], np.r_[held[1], fp.view(np.uint64)]
            # The last key may go on in the next batch.
            cut = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1:]).sum())
            if cut:
                a, b = key_links(held[0][:cut], held[1][:cut], pivots, max_bits)
                held = held[0][cut:], held[1][cut:]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs`` (doc_id, text) by near-equal fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest doc_id reachable over links, one row per row of ``docs``. Texts without words
    have fingerprint 0, and so are copies of each other. Other columns are dropped.
    """
    hashed = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(distinct.select("fp"), max_bits))
    member = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest id stays.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    copies = near_duplicates(docs, words, max_bits).where("component_id != doc_id").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(docs.columns)
