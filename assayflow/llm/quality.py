"""Quality classifier: logistic regression over hashed word n-grams, trained with
follow-the-regularised-leader updates and scored as a sparse dot product."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm import corpus
from assayflow.session import ship_package

#: Runs of letters and digits, or of other signs: both tell good text from junk.
TOKENS = re.compile(r"\w+|[^\w\s]+")
BITS = 18
THRESHOLD = 0.3
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Stands for any word pair that repeats one word.
_REPEATED = 1


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a whole text, with unit-length log counts.

    A text without words has no n-gram. A pair of equal words counts as a repetition,
    whichever the word.
    """
    tokens = TOKENS.findall(text or "")
    if not tokens:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    h = np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) for t in tokens), np.uint64, len(tokens))
    pairs = (h[:-1] * _MIX_A) ^ (h[1:] + _MIX_A)
    pairs[h[:-1] == h[1:]] = _REPEATED
    slots = (np.concatenate([h, pairs]) * _MIX_B) >> np.uint64(64 - BITS)
    found, counts = np.unique(slots.astype(np.int32), return_counts=True)
    values = 1 + np.log(counts)
    return found, (values / np.sqrt(values @ values)).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4,
          alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-5) -> QualityModel:
    """Follow the regularised leader, coordinate by coordinate, over ``rows`` in order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for (slots, values), label in zip(rows, labels):
            zi, ni = z[slots], n[slots]
            w, b = weights(zi, ni), -bias_z * alpha / (beta + bias_n ** 0.5)
            error = float(corpus.sigmoid(w @ values + b)) - label
            g = error * values
            z[slots] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[slots] = ni + g * g
            bias_z += error - ((bias_n + error * error) ** 0.5 - bias_n ** 0.5) / alpha * b
            bias_n += error * error
    return QualityModel(weights(z, n).astype(np.float32), -bias_z * alpha / (beta + bias_n ** 0.5))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000) -> QualityModel:
    """Train on about ``sample_docs`` labelled documents (``labels``: doc_id, quality 0/1).

    The bound does not grow with the table. The executors hash the texts; the driver
    gets the sample's sparse rows and updates the weights in order of a hash. Without
    labels every text scores 0.5.
    """
    everyone = labels.where("quality is not null").select("doc_id", "quality", F.lit(1).alias("_all"))
    known = everyone.where(~corpus.held_out(F.col("doc_id")))
    small = corpus.class_sample(known, "doc_id", "_all", sample_docs)

    ship_package(docs.sparkSession)

    @F.pandas_udf("slots binary, counts binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(s.tobytes(), v.tobytes()) for s, v in map(ngrams, texts)], columns=["slots", "counts"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(small), "doc_id")
        .select("doc_id", "quality", hashed("text").alias("x")).select("doc_id", "quality", "x.*").toPandas()
    )
    order = np.argsort([zlib.crc32(str(i).encode()) for i in rows["doc_id"]], kind="stable")
    features = [(np.frombuffer(rows["slots"][i], np.int32), np.frombuffer(rows["counts"][i], np.float32)) for i in order]
    return train(features, rows["quality"].to_numpy(float)[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) to ``docs``.

    Null and empty texts get the score of the bias alone. Columns of the same names are
    replaced; repeated rows get equal results.
    """
    shared = corpus.broadcast(docs, model)

    @F.pandas_udf("double")
    def dot(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value.weights, shared.value.bias
        for texts in batches:
            sums = np.array([weights[slots] @ values + bias for slots, values in map(ngrams, texts)], float)
            yield pd.Series(corpus.sigmoid(sums))

    return (
        corpus.without(docs, "score", "predicted")
        .withColumn("score", dot("text"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )
