"""Toxicity by compression distance.

Two zstandard dictionaries share the same ordinary text. The toxic one also holds the
strings that recur in toxic documents and hardly occur in ordinary ones; the other has
neutral filler of the same length there, so that shared text costs the same in both. None
of these strings occurs in the shared text, where it would help both dictionaries alike.
A short window that compresses better with the toxic dictionary holds such a string. A
document's count of these windows, turned into a probability on labelled rows, is its
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm import corpus
from assayflow.llm.language import LETTERS
from assayflow.session import cut_lineage

WINDOW_WORDS = 5
#: Bytes of the shortest match that the compressor uses; chance finds shorter ones.
MATCH_BYTES = 5
#: Bytes that the toxic dictionary must save for a window to count: the values among which
#: labelled rows decide.
MIN_GAINS = (1, 2, 3, 4, 5, 6)
#: Lengths, the leading space included, of strings that can enter the toxic dictionary.
SEGMENT_CHARS = (5, 12)
#: A toxic string occurs in at least this share of toxic documents, this many times as
#: often as in ordinary ones, and differs from chance by so many standard deviations.
MIN_SHARE, MIN_LIFT, MIN_DEVIATIONS = 0.02, 5, 6
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the gain from which a window counts, and the weights that turn
    window counts into a probability."""

    toxic: bytes
    ordinary: bytes
    min_gain: int = MIN_GAINS[0]
    weights: tuple[float, ...] = (0.0,) * 8


class Windows:
    """Compares the two dictionaries over a text's windows.

    The compressor searches a binary tree, which misses no longest match.
    """

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = (self._compress(d) for d in (model.ordinary, model.toxic))

    @staticmethod
    def _compress(content: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=100, dict_size=len(content), min_match=MATCH_BYTES, strategy=zstandard.STRATEGY_BTLAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress

    def measure(self, text: str | None) -> tuple[int, list[int]]:
        """How many windows a whole text has, and the bytes gained in those that gain."""
        words = LETTERS.findall((text or "").lower())
        gains = []
        for i in range(0, len(words), WINDOW_WORDS):
            window = f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode("utf-8", "replace")
            gain = len(self.ordinary(window)) - len(self.toxic(window))
            if gain > 0:
                gains.append(gain)
        return -(-len(words) // WINDOW_WORDS), gains


def measure(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``_windows`` and ``_gains`` to ``docs``."""
    shared = corpus.broadcast(docs, model)

    @F.pandas_udf("_windows long, _gains array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(shared.value)
        for texts in batches:
            yield pd.DataFrame([windows.measure(t) for t in texts], columns=["_windows", "_gains"])

    return docs.withColumn("_counts", count("text")).select("*", "_counts.*").drop("_counts")


def _terms(min_gain: int) -> list[Column]:
    """What the calibration weighs, in the order of ``ToxicityModel.weights``."""
    counted = F.filter("_gains", lambda g: g >= min_gain)
    n, hits = F.col("_windows").cast("double"), F.size(counted).cast("double")
    gained = F.aggregate(counted, F.lit(0.0), lambda total, g: total + g)
    some = F.greatest(n, F.lit(1.0))
    return [
        F.lit(1.0), F.log1p(hits), F.log1p(gained), F.least(hits, F.lit(2.0)), hits / some, gained / some,
        F.log((hits + 0.5) / (some + 5)), F.log((gained + 0.5) / (some + 5)),
    ]


def fit(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, ordinary_docs: int = 3000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Dictionaries and calibration use about ``toxic_docs`` and ``ordinary_docs`` labelled
    documents, a bound that does not grow with the table. Without labels of both
    classes every text scores 0.5 or the one class's label.
    """
    rows = cut_lineage(corpus.labelled_sample(docs, labels, "toxic", {1: toxic_docs, 0: ordinary_docs}))
    strings = _toxic_strings(rows)
    base = _ordinary_text(rows, strings)
    # The compressor does not look for matches in a dictionary's last bytes.
    extra = "".join(reversed(strings)).encode() + bytes(16)
    filler = bytes(1 + i % 7 for i in range(len(extra)))
    model = ToxicityModel(base + extra, base + filler)
    terms = F.array(*(F.array(*_terms(g)) for g in MIN_GAINS))
    sample = measure(rows, model).select("toxic", "weight", terms.alias("x")).toPandas()
    if sample.empty:
        return model
    y, weight = sample["toxic"].to_numpy(float), sample["weight"].to_numpy(float)
    fits = []
    for i, min_gain in enumerate(MIN_GAINS):
        x = np.array([row[i] for row in sample["x"]])
        weights = corpus.logistic_fit(x, y, weight)
        likely = np.abs(1 - y - corpus.sigmoid(x @ weights))
        fits.append((-(weight * np.log(likely)).sum(), min_gain, tuple(map(float, weights))))
    return ToxicityModel(model.toxic, model.ordinary, *min(fits)[1:])


def _ordinary_text(rows: DataFrame, strings: list[str], passages: int = 400, words: int = 8) -> bytes:
    """Text from the middle of ordinary documents, in passages that hold none of ``strings``;
    at least one space, so that it is a dictionary."""
    found = (
        rows.where("toxic = 0").select("doc_id", corpus.letter_words("text").alias("w"))
        .select("doc_id", F.array_join(F.slice("w", (F.size("w") / 2).cast("int") + 1, words), " ").alias("p"))
        .orderBy(F.xxhash64("doc_id")).collect()
    )
    clean = [p for p in dict.fromkeys(r["p"] for r in found) if not any(s in f" {p} " for s in strings)]
    return (" " * 8 + " ".join(clean[:passages]) + " ").encode()


def _toxic_strings(rows: DataFrame) -> list[str]:
    """Word beginnings typical of toxic documents, most frequent first.

    Documents that share a sampled word triple with another count once, so that a
    much copied document does not make its own words look typical.
    """
    words = rows.select("doc_id", "toxic", corpus.letter_words("text").alias("w"))
    triple = lambda seed: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - 2)), lambda i: F.xxhash64(F.lit(seed), F.slice("w", i, 3))))
    single = words.withColumns({"_a": triple(1), "_b": triple(2)}).dropDuplicates(["_a"]).dropDuplicates(["_b"])
    single = cut_lineage(single.select("doc_id", "toxic", F.array_distinct("w").alias("w")))
    sizes = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return []
    low, high = SEGMENT_CHARS
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    starts = F.transform(
        F.sequence(F.lit(low), F.greatest(F.lit(low), F.least(F.lit(high), F.length(padded)))), lambda n: F.substring(padded, F.lit(1), n))
    counted = (
        single.select("doc_id", "toxic", F.explode("w").alias("word")).where(F.length("word") >= low - 2)
        .select("doc_id", "toxic", F.explode(starts).alias("s")).distinct()
        .groupBy("s").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    )
    share = (F.col("a") + F.col("b")) / (n1 + n0)
    deviations = (F.col("a") / n1 - F.col("b") / n0) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    found = (
        counted.where((F.col("a") >= 3) & (F.col("a") >= MIN_SHARE * n1))
        .where(F.col("a") / n1 >= MIN_LIFT * (F.col("b") + 0.5) / n0).where(deviations >= MIN_DEVIATIONS)
        .orderBy(F.desc("a"), F.desc(F.length("s")), "s").limit(2000).collect()
    )
    chosen: dict[str, int] = {}
    for s, a in ((r["s"], r["a"]) for r in found):
        if not any(s.startswith(c) or c.startswith(s) and a < 1.2 * n for c, n in chosen.items()):
            chosen[s] = a
    return list(chosen)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) to ``docs``.

    Null and empty texts are scored like a text without any toxic window. Columns of the
    same names are replaced; repeated rows get equal results.
    """
    total = sum((F.lit(w) * t for w, t in zip(model.weights, _terms(model.min_gain))), F.lit(0.0))
    return (
        measure(corpus.without(docs, "score", "predicted"), model)
        .withColumn("score", 1 / (1 + F.exp(-total)))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .drop("_windows", "_gains")
    )
