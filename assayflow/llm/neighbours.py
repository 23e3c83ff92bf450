"""Approximate nearest neighbours by multiprobe p-stable hashing.

Unit vectors are projected on random normal directions and cut into slots, and a table's
slots together name a bucket. A query visits its own bucket and then those next to it, in
the order in which they most likely hold near vectors: by its squared distance to the slot
borders that it would have to cross. What the visited buckets of all tables hold is ranked
by exact cosine. Large buckets are split into blocks, so no task holds a whole bucket.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.llm.streams import sorted_groups
from assayflow.session import cut_lineage, ship_package

#: Numbers in the vectors of a block's rows, and of its queries. Rows are sent once per block of
#: queries and queries once per block of rows, so large blocks mean little traffic.
BLOCK_NUMBERS = 1 << 21
#: Cosines that a task holds at once.
COSINES_AT_ONCE = 1 << 22
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hashing:
    """Tables, directions and slot width of the hash, and buckets visited per table.

    The defaults find over nine tenths of the true neighbours even where these are hardly
    nearer than other vectors. Clustered vectors need fewer ``probes`` and smaller slots.
    """

    tables: int = 2
    directions: int = 6
    width: float = 2.5
    probes: int = 80
    seed: int = 7

    def slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Slot coordinates, with fractions, of unit vectors."""
        random = np.random.default_rng((self.seed, table, vectors.shape[1]))
        directions = random.normal(size=(vectors.shape[1], self.directions))
        return (vectors @ directions + random.uniform(0, self.width, self.directions)) / self.width

    def visited(self, slots: np.ndarray) -> list[np.ndarray]:
        """Buckets of one query, its own first, then by growing distance to their borders."""
        home = np.floor(slots).astype(np.int64)
        part = slots - home
        moves = sorted([(p * p, j, -1) for j, p in enumerate(part)] + [((1 - p) ** 2, j, 1) for j, p in enumerate(part)])
        found, heap = [home], [(moves[0][0], (0,))]
        while heap and len(found) < self.probes:
            cost, chosen = heapq.heappop(heap)
            if len({moves[m][1] for m in chosen}) == len(chosen):
                bucket = home.copy()
                for m in chosen:
                    bucket[moves[m][1]] += moves[m][2]
                found.append(bucket)
            last = chosen[-1]
            if last + 1 < len(moves):
                heapq.heappush(heap, (cost + moves[last + 1][0], (*chosen, last + 1)))
                heapq.heappush(heap, (cost - moves[last][0] + moves[last + 1][0], (*chosen[:-1], last + 1)))
        return found


def _name(buckets: np.ndarray, table: int, dimensions: int) -> np.ndarray:
    """One long per bucket from its slot coordinates."""
    h = np.full(len(buckets), table * 1_000_003 + dimensions, np.uint64)
    for column in buckets.T:
        h = (h ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h.view(np.int64)


def _buckets(hashing: Hashing, all_probes: bool) -> Column:
    @F.pandas_udf("array<long>")
    def name(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = np.stack(vectors.iloc[rows].to_numpy()).astype(float)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            names = []
            for table in range(hashing.tables):
                slots = hashing.slots(x, table)
                if all_probes:
                    names.append([_name(np.array(hashing.visited(s)), table, size) for s in slots])
                else:
                    names.append(_name(np.floor(slots).astype(np.int64), table, size)[:, None])
            for i, row in enumerate(rows):
                out[row] = np.concatenate([n[i] for n in names])
        return pd.Series(out)

    return name("v")


def _usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Different ids and vectors that have a direction: all parts finite, not all of them zero.

    Repeated rows go here, so that they take no places among a block's nearest rows. Single
    precision is kept where a table has it: it takes half the room and is exact in double precision.
    """
    single = getattr(vectors.select(vector).schema[0].dataType, "elementType", None) == T.FloatType()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (
        vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("v"))
        .where(F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False)))
        .dropDuplicates(["id", "v"])
    )


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest rows of every query within each block."""
    waiting: list[np.ndarray] = []
    for block in sorted_groups(batches):
        ids = block["id"].to_numpy()
        is_query = block["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            continue
        v = np.concatenate([c.flatten().to_numpy() for c in block["v"].chunks]).reshape(len(ids), -1).astype(float)
        norm = np.linalg.norm(v, axis=1)
        x, x_ids, x_norm = v[~is_query], ids[~is_query], norm[~is_query]
        unit = (x / x_norm[:, None]).T
        asked, size = np.flatnonzero(is_query), max(1, COSINES_AT_ONCE // len(x))
        for some in (asked[i:i + size] for i in range(0, len(asked), size)):
            q, q_ids, q_norm = v[some], ids[some], norm[some]
            near = (q / q_norm[:, None]) @ unit
            near[q_ids[:, None] == x_ids[None, :]] = -np.inf
            # Rows about as near as the k-th are scored again, each pair by itself, so that
            # equal vectors get equal scores.
            cut = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(q), -2.0)
            a, b = np.nonzero(near >= np.maximum(cut, -2.0)[:, None] - 1e-9)
            score = np.concatenate([(q[a[i:i + 65536]] * x[b[i:i + 65536]]).sum(1) for i in range(0, len(a), 65536)] or [np.zeros(0)])
            waiting.append(_first(np.rec.fromarrays([q_ids[a], x_ids[b], score / (q_norm[a] * x_norm[b])], names="q,x,s"), k))
        if sum(map(len, waiting)) > 200_000:
            yield _rows(_first(np.concatenate(waiting), k))
            waiting = []
    if waiting:
        yield _rows(_first(np.concatenate(waiting), k))


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best different rows of every query, ties to the smaller id."""
    if not len(found):
        return found
    found = found[np.lexsort((found["x"], -found["s"], found["q"]))]
    again = np.r_[False, (found["q"][1:] == found["q"][:-1]) & (found["x"][1:] == found["x"][:-1])]
    found = found[~again]
    start = np.flatnonzero(np.r_[True, found["q"][1:] != found["q"][:-1]])
    place = np.arange(len(found)) - np.repeat(start, np.diff(np.r_[start, len(found)]))
    return found[place < k]


def _rows(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[c])) for c in "qxs"], ["query_id", "vec_id", "score"])


def _deal(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows and queries of the same ``bucket``, with the ``key`` of each block that they are compared in."""
    # One row per bucket: their number depends on the hashing, not on the data.
    count = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.sum(F.size("v")) / BLOCK_NUMBERS).cast("int").alias(name))
    blocks = F.broadcast(count(rows, "row_blocks").join(count(queries, "query_blocks"), "bucket"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    r = rows.join(blocks, "bucket").withColumn("r", part("row_blocks")).withColumn("q", every("query_blocks"))
    q = queries.join(blocks, "bucket").withColumn("q", part("query_blocks")).withColumn("r", every("row_blocks"))
    shape = lambda df, is_query: df.select(F.xxhash64("bucket", "r", "q").alias("key"), "id", "v", F.lit(is_query).alias("is_query"))
    return shape(r, False).union(shape(q, True))


def _compare(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Nearest rows of queries with the same ``bucket``, block by block."""
    return (
        _deal(rows, queries).repartition("key").sortWithinPartitions("key")
        .mapInArrow(lambda batches: _best(batches, k), FOUND)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
            vector: str = "embedding", hashing: Hashing = Hashing()) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine found for every row of ``queries``.

    Returns query_id, ``rank`` (from 1), vec_id and ``score``, the cosine of the original
    vectors in double precision; ties go to the smaller id. A row is never its own
    neighbour. Vectors that are null, zero or hold null or non-finite parts take no part,
    vectors of different lengths are not compared, and repeated rows count once. Queries
    whose buckets hold fewer than ``k`` rows are compared with all rows.
    """
    ship_package(vectors.sparkSession)
    rows, asked = _usable(vectors, id_column, vector), _usable(queries, id_column, vector)
    first = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    found = cut_lineage(first(_compare(
        rows.select("id", "v", F.explode(_buckets(hashing, False)).alias("bucket")),
        asked.select("id", "v", F.explode(_buckets(hashing, True)).alias("bucket")), k).distinct()))
    served = found.groupBy("query_id").count().where(F.col("count") >= k)
    missed = cut_lineage(asked.join(served, asked["id"] == served["query_id"], "left_anti"))
    if not missed.isEmpty():
        by_length = lambda df: df.withColumn("bucket", F.size("v").cast("long"))
        rest = first(_compare(by_length(rows), by_length(missed), k).distinct())
        found = found.join(missed, found["query_id"] == missed["id"], "left_anti").union(rest)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
