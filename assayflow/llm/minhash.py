"""Near-duplicate detection with MinHash signatures and a multi-index Hamming join.

A document is its set of word shingles. A signature has CODES codes of 16 bits, each of the
shingle that comes first in one of as many random orders, so two documents' signatures
differ in about as large a part of their codes as their sets do. Signatures are cut
into chunks. If two of them differ in at most ``max_distance`` codes, then by the
pigeonhole principle some chunk differs in at most ALLOWED. Every way of leaving so many
codes out of a chunk is a key, so all these pairs meet.

Thousands of near copies may meet under a key, and they are not all paired. Links that
connect near signatures form regions; every text then goes to its region once, where the
full sets decide which documents are linked. A region too large for a task is cut into
blocks, and each two blocks are compared by a task.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.llm.components import connected_components
from assayflow.llm.corpus import split_words, spread_join
from assayflow.session import cut_lineage, ship_package

SHINGLE_WORDS = 4
#: Percent of two documents' shingles that both have.
MIN_SHARE = 80
CODES, CHUNKS, ALLOWED = 32, 8, 1
SEED = 7
#: Shingles whose documents are compared in one task; each document counts at least LEAST_WEIGHT.
BLOCK_SHINGLES, LEAST_WEIGHT = 1 << 20, 256
#: Up to so many rows (a signature of 64 bytes each) are sent to every task.
BROADCAST_ROWS = 1 << 18
#: Up to so many links (16 bytes each) are followed in one task.
LINKS_TOGETHER = 1 << 20

NONE = np.zeros(0, np.int64)


def max_distance(chunks: int = CHUNKS, allowed: int = ALLOWED) -> int:
    """Largest number of differing codes at which some chunk must have at most ``allowed``."""
    return chunks * (allowed + 1) - 1


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of every text's distinct shingles of ``size`` words.

    A-Z are lower-cased. Fewer words make one shingle; without words the set is empty.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w.as_buffer()) for w in encoded.dictionary], np.uint64)
    word = known[encoded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        n = min(size, b - a)
        h = np.zeros(b - a - n + 1 if n else 0, np.uint64)
        for i in range(n):
            h = h * np.uint64(0x9E3779B97F4A7C15) + word[a + i:a + i + len(h)]
            h ^= h >> np.uint64(29)
        yield np.unique(h * np.uint64(0xBF58476D1CE4E5B9))


def signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """16 bits of the shingle hash that is smallest after each of the multiplications ``orders``."""
    least = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        h = shingles[i:i + 4096]
        least = np.minimum(least, ((h ^ (h >> np.uint64(32)))[None, :] * orders[:, None]).min(1, initial=least.max()))
    return (least >> np.uint64(24)).astype(np.uint16)


def random_orders(codes: int = CODES) -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 1 << 63, codes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``n_shingles``, ``content`` (a hash of the whole set) and ``codes`` for every row of ``docs``."""
    ship_package(docs.sparkSession)
    orders = random_orders()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, content, codes = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                n.append(len(shingles))
                content.append(xxhash.xxh64_intdigest(shingles.tobytes()))
                codes.append(signature(shingles, orders).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(codes, pa.binary())],
                ["doc_id", "n_shingles", "content", "codes"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, n_shingles long, content long, codes binary")


def keyed(nodes: DataFrame) -> DataFrame:
    """Every key of every signature: ``key``, ``node`` and ``brief``, the low byte of each code."""
    per_chunk = CODES // CHUNKS
    kept = np.array(list(itertools.combinations(range(per_chunk), per_chunk - ALLOWED)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, per_chunk)
            chosen = codes[:, :, kept].astype(np.uint64)
            # The codes left, the chunk and the choice make up a key.
            key = (np.arange(CHUNKS)[:, None] * len(kept) + np.arange(len(kept))).astype(np.uint64)[None] + np.uint64(1)
            for i in range(kept.shape[1]):
                key = (key * np.uint64(0x9E3779B97F4A7C15)) ^ (key >> np.uint64(31)) ^ chosen[..., i]
            times = key[0].size
            brief = pa.array([c.tobytes() for c in codes.reshape(len(codes), -1).astype(np.uint8)], pa.binary())
            which = pa.array(np.repeat(np.arange(len(codes)), times))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.reshape(-1).view(np.int64)), batch.column(0).take(which), brief.take(which)], ["key", "node", "brief"])

    return nodes.select("node", "codes").mapInArrow(spell, "key long, node long, brief binary")


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what belongs together among 0..n-1, found group by group.

    ``linked`` says which of some numbers a number is linked with. Each is only compared
    with those that no group has taken yet.
    """
    left = np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            found = linked(x, left)
            yield x, left[found]
            queue.extend(left[found].tolist())
            left = left[~found]


def links_by_key(rows: DataFrame, connect: Callable[[pa.Table], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Links (``a``, ``b``) between nodes that share a ``key``; ``connect`` takes all rows of one key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
            if held is None or not len(held):
                continue
            key = held["key"].to_numpy()
            # The last key may go on in the next batch.
            stop = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
            edges = [*np.flatnonzero(np.r_[stop > 0, key[1:stop] != key[:max(stop, 1) - 1]]).tolist(), stop]
            a, b = [NONE], [NONE]
            for start, end in zip(edges, edges[1:]):
                group = held.slice(start, end - start)
                node = group["node"].to_numpy()
                for x, found in connect(group):
                    a.append(np.full(len(found), node[x]))
                    b.append(node[found])
            held = held.slice(stop)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(run, "a long, b long")


def _briefs(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint8).reshape(-1, CODES)


def near_signatures(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Links between rows whose signatures are within the distance."""
    brief, limit = _briefs(rows), max_distance()
    return spanning_links(len(brief), lambda x, others: (brief[others] != brief[x]).sum(1) <= limit)


def alike(size: int, share: int) -> Callable[[pa.Table], Iterator[tuple[int, np.ndarray]]]:
    """Links between rows whose full shingle sets have ``share`` percent in common, of those with near signatures."""

    def connect(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        brief, limit = _briefs(rows), max_distance()
        sets = list(shingle_sets(rows["text"].combine_chunks(), size))
        n = np.array([len(x) for x in sets])
        start = np.cumsum(n) - n
        known, number = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(known), bool)

        def linked(x: int, others: np.ndarray) -> np.ndarray:
            found = (brief[others] != brief[x]).sum(1) <= limit
            near = others[found]
            if len(near):
                own = number[start[x]:start[x] + n[x]]
                marked[own] = True
                ends = np.cumsum(n[near])
                every = np.arange(ends[-1]) + np.repeat(start[near] - ends + n[near], n[near])
                both = np.add.reduceat(marked[number[every]], ends - n[near], dtype=np.int64)
                marked[own] = False
                found[found] = 100 * both >= share * (n[x] + n[near] - both)
            return found

        return spanning_links(len(sets), linked)

    return connect


def link_groups(nodes: DataFrame, docs: DataFrame, size: int = SHINGLE_WORDS, share: int = MIN_SHARE) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over links, for all nodes that reach a smaller one.

    ``nodes`` has ``node``, a doc_id of ``docs``, its ``n_shingles`` and ``codes``.
    """
    met = keyed(nodes).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").drop("n")
    regions = connected_components(links_by_key(met, near_signatures), LINKS_TOGETHER).withColumnRenamed("root", "region")
    regions = regions.union(regions.select("region", "region").distinct())
    members = cut_lineage(nodes.join(regions, "node"))
    # A large region is cut into blocks, and each pair of blocks is a task of its own.
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    blocks = members.groupBy("region").agg(F.ceil(weight / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    placed = spread_join(members, blocks, "region", "node").select(
        "node", "region", "codes", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.where("blocks = 1 or block != other").select(
        F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "node", "codes")
    placed = F.broadcast(placed) if members.count() <= BROADCAST_ROWS and placed.count() <= BROADCAST_ROWS else placed
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(placed, "node")

    @F.pandas_udf("binary")
    def brief(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: np.frombuffer(c, np.uint16).astype(np.uint8).tobytes())

    return connected_components(links_by_key(texts.select("key", "node", brief("codes").alias("brief"), "text"), alike(size, share)), LINKS_TOGETHER)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, share: int = MIN_SHARE) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets have at least ``share`` percent in common.

    Words are stretches without ASCII white space, with A-Z lower-cased; a text with fewer
    than ``size`` words is one shingle. Returns per row of ``docs``: ``doc_id``, ``n_shingles``
    (distinct ones), ``component_id`` (the smallest doc_id reachable over links) and
    ``kept`` (whether it is that one). Null texts and texts without words are linked with
    nothing. Rows with the same doc_id are one document. Other columns are dropped.
    """
    hashed = cut_lineage(signatures(docs, size))
    # Equal sets are one node, named by its smallest doc_id.
    nodes = cut_lineage(hashed.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("codes").alias("codes")))
    roots = link_groups(nodes, docs, size, share)
    named = nodes.select("content", "node").join(roots, "node", "left").select("content", F.coalesce("root", "node").alias("component_id"))
    full = spread_join(hashed.where("n_shingles > 0").select("doc_id", "n_shingles", "content"), named, "content", "doc_id")
    empty = hashed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "n_shingles", "component_id").union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))
