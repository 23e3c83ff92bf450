"""Language identification by compression.

Every language gets a zstandard raw-content dictionary of its own text. A text is
encoded with each dictionary and belongs to the language whose dictionary makes it
smallest; where the best two lengths are nearly the same, it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm import corpus

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Bytes of normalised text compressed at once; dictionaries help most in short inputs.
CHUNK_BYTES = 2048
#: Added to every chunk. Without it, a short text is stored as it is, whatever the dictionary.
FILLER = b" " * 64
#: Share by which the runner-up must be longer, or the text is rejected.
MIN_MARGIN = 0.003
RESULT = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order with the dictionary bytes of each."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]
    level: int = 9


def normalise(text: str) -> bytes:
    """Lower-cased runs of letters between single spaces; empty if there is no letter."""
    words = LETTERS.findall(text.lower())
    return f" {' '.join(words)} ".encode("utf-8", "replace") if words else b""


def fit(docs: DataFrame, passages: int = 500, passage_words: int = 24) -> LanguageModel:
    """Learn one dictionary per non-null ``lang`` from ``docs`` (doc_id, text, lang).

    Each language is represented by about ``passages`` passages of ``passage_words``
    words from the middle of as many documents; only these reach the driver. Repeated
    passages count once. An empty table gives a model that knows no language.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = (
        corpus.class_sample(usable, "doc_id", "lang", passages)
        .select("doc_id", "lang", corpus.letter_words("text").alias("words"))
        .select("doc_id", "lang", F.slice("words", (F.size("words") / 3).cast("int") + 1, passage_words).alias("p"))
        # A passage that repeats a few words says little about its language.
        .where(F.size(F.array_distinct("p")) * 2 >= F.size("p"))
        .select("doc_id", "lang", F.array_join("p", " ").alias("p"))
        .where("p != ''")
        .collect()
    )
    texts: dict[str, dict[str, None]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
        texts.setdefault(r["lang"], {})[r["p"]] = None
    names = tuple(sorted(texts))
    return LanguageModel(names, tuple(f" {' '.join(texts[n])} ".encode() for n in names))


class Identifier:
    """Compressors of one model, made once per Python worker task."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.compressors = [
            zstandard.ZstdCompressor(
                level=model.level,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            for d in model.dictionaries
        ]

    def identify(self, text: str | None) -> tuple[str, float, float, bool]:
        """(language, score, margin, rejected) of a whole text."""
        data = normalise(text or "")
        if not data or not self.languages:
            return UNKNOWN, 0.0, 0.0, True
        lengths = np.zeros(len(self.languages))
        for start in range(0, len(data), CHUNK_BYTES):
            chunk = data[start:start + CHUNK_BYTES] + FILLER
            for i, c in enumerate(self.compressors):
                lengths[i] += len(c.compress(chunk))
        best = int(lengths.argmin())
        if len(lengths) == 1:
            return self.languages[best], 1.0, 1.0, False
        runner_up = np.delete(lengths, best).min()
        margin = float(1 - lengths[best] / runner_up)
        # Lengths as a share of the best, turned into weights that sum to one.
        weights = np.exp(-(lengths / lengths[best] - 1) / 0.02)
        return self.languages[best], float(1 / weights.sum()), margin, margin < MIN_MARGIN


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected`` to ``docs``.

    Null texts and texts without a letter get ``und``, score 0 and are rejected. Equal
    lengths go to the alphabetically first language and are rejected, since their
    margin is 0. Columns of the same names are replaced; repeated rows get equal results.
    """
    shared = corpus.broadcast(docs, model)

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([identifier.identify(t) for t in texts], columns=["lang_pred", "score", "margin", "rejected"])

    added = ("lang_pred", "score", "margin", "rejected")
    return (
        corpus.without(docs, *added, "_found")
        .withColumn("_found", predict("text"))
        .select("*", "_found.*")
        .drop("_found")
    )
