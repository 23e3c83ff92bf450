"""Shared pieces of the corpus operators: the fold rule for held-out documents,
bounded hash samples, word arrays, and a helper for clashing column names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.session import ship_package

HASH_SPACE = 1 << 30


def broadcast(df: DataFrame, value: object) -> Broadcast:
    """``value`` for the executors' Python workers, which also get this package."""
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(value)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that an operator is about to add (case-insensitive)."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def letter_words(text: str | Column) -> Column:
    """Lower-cased runs of letters of a text, as an array (one empty string if none)."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), " ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts in one array, and where each text begins."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words, offsets = pieces.flatten(), pieces.offsets.to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    return words.filter(pa.array(real)), np.r_[0, np.cumsum(real)][offsets - offsets[0]]


def spread_join(many: DataFrame, one: DataFrame, key: str, row: str, parts: int = 16) -> DataFrame:
    """Join ``many`` rows to the single row of ``one`` with their ``key``.

    Rows of a common key are spread over ``parts`` tasks by their column ``row``, and every
    row of ``one``, which must be narrow, goes to each of these.
    """
    many = many.withColumn("_part", F.pmod(F.xxhash64(row), F.lit(parts)))
    one = one.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return many.join(one, [key, "_part"]).drop("_part")


def class_sample(rows: DataFrame, key: str, label: str, sizes: dict | int) -> DataFrame:
    """About so many rows of each label, all rows of a smaller class, with a ``weight``.

    ``sizes`` maps labels to sizes, or is one size for every label. Rows are chosen by a
    hash of ``key``, so the choice does not depend on partitioning, and their number does
    not grow with the table; only one count per label reaches the driver. ``weight`` is
    how many rows of the class each chosen row stands for.
    """
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(HASH_SPACE))
    chosen, weight = F.lit(False), F.lit(None).cast("double")
    for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        size = sizes if isinstance(sizes, int) else sizes.get(r[label], 0)
        cut = min(HASH_SPACE, int(HASH_SPACE * size / r["count"]) + 1)
        is_class = F.col(label) == F.lit(r[label])
        chosen = chosen | (is_class & (place < cut))
        weight = F.when(is_class, HASH_SPACE / cut).otherwise(weight)
    return rows.where(chosen).withColumn("weight", weight)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sizes: dict | int) -> DataFrame:
    """A bounded sample of labelled documents outside the held-out fold:
    doc_id, text, label, weight.

    The sample is drawn from the labels, so it is small enough to broadcast to the
    documents, which are read once.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", label)
    small = class_sample(known, "doc_id", label, sizes)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(small), "doc_id")


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    weight = weight / weight.mean()
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + ridge * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + (ridge + 1e-9) * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
    return w


def sigmoid(v: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(v, -35, 35)))
