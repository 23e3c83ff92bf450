"""Sequence packing by power-of-two decomposition.

The token ids of a document are cut into pieces whose lengths are powers of two: as many
of the longest as fit, then one for every binary digit of the rest. A piece is a
sequence of its own, so nothing is padded and no sequence crosses documents; trainers
batch the pieces of one length together.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm import corpus

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 400_000
ID_BYTES = 4


class WordCache:
    """Token ids of whole texts, from the remembered ids of their words.

    The tokenizer drops white space, ignores case and never joins characters across
    white space, so a text's ids are those of its words in order. Letters are not joined to
    signs that follow them either, so a word and the same word before a comma are encoded
    once. Texts in which Python and the tokenizer may disagree on case, white space or
    composed characters, and those that hold one of its control strings, are encoded as they are.
    """

    #: Characters that are plain letters, signs or white space to both sides.
    SIMPLE = frozenset(map(chr, [*range(9, 14), *range(32, 127), *range(0xA1, 0x250)])) - {"İ", "\xa3", "\xad"}
    DIVIDER = "\xa3"
    #: Signs that may follow a word; an apostrophe can belong to the letters after it.
    SIGNS = "".join(c for c in string.punctuation if c != "'")
    #: Words that are encoded as one text.
    TOGETHER = 200

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.control = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.divider = self._encode([self.DIVIDER])[0]
        self.by_words = len(self.divider) == 1 and self._independent("One  two\nthree, x", ["one", "two", "three,", "x"])
        self.last = self._last_ids() if self._independent("three, two?!", ["three", ",", "two", "?!"]) else None
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _independent(self, text: str, parts: list[str]) -> bool:
        whole, *found = self._encode([text, *parts])
        return np.array_equal(whole, np.concatenate(found))

    def _last_ids(self) -> np.ndarray | None:
        """Whether an id is the last one of a word, for models that mark their last ids."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self.tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values()) + 1, bool)
        last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return last

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        letters, signs, others = {}, set(), []
        for w in words:
            stem = w.rstrip(self.SIGNS)
            if self.last is not None and stem.isalpha():
                letters[w] = stem
                signs.add(w[len(stem):])
            else:
                others.append(w)
        stems = list(set(letters.values()).difference(self.known))
        for start in range(0, len(stems), self.TOGETHER):
            some = stems[start:start + self.TOGETHER]
            ids = self._encode([" ".join(some)])[0]
            ends = (np.flatnonzero(self.last[ids]) + 1) * ID_BYTES
            if len(ends) == len(some):
                data, begin = ids.tobytes(), 0
                for w, end in zip(some, ends.tolist()):
                    self.known[w] = data[begin:end]
                    begin = end
            else:
                self._learn_divided(some)
        self._learn_divided([*others, *(s for s in signs if s and s not in self.known)])
        for w, stem in letters.items():
            if len(stem) < len(w):
                self.known[w] = self.known[stem] + self.known[w[len(stem):]]

    def _learn_divided(self, words: list[str]) -> None:
        """Encode words together, divided by a sign that always has one id of its own."""
        for start in range(0, len(words), self.TOGETHER):
            some = words[start:start + self.TOGETHER]
            ids = self._encode([f" {self.DIVIDER} ".join(some)])[0]
            pieces = np.split(ids, np.flatnonzero(ids == self.divider[0]))
            for w, p in zip(some, [pieces[0], *(p[1:] for p in pieces[1:])], strict=True):
                self.known[w] = p.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        out: list[bytes | None] = [None] * len(texts)
        words = {}
        for i, text in enumerate(texts):
            if self.by_words and self.SIMPLE.issuperset(text):
                lower = text.lower()
                if not any(c in lower for c in self.control):
                    words[i] = lower.split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(set().union(*words.values()).difference(self.known))
        for i, ws in words.items():
            out[i] = b"".join(map(self.known.__getitem__, ws))
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self._encode([texts[i] for i in rest]) if rest else []):
            out[i] = ids.tobytes()
        return out


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Add ``ids``, the binary token ids of ``text`` followed by ``end_id``.

    ``tokenizer`` is the path of a tokenizer file of the ``tokenizers`` library. The driver
    reads it; executors get its content. A null text is encoded like an empty one.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = corpus.broadcast(docs, f.read())
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = WordCache(shared.value)
        for texts in batches:
            values = [t or "" for t in texts]
            # Few texts at a time, so that the new words of a batch stay few.
            yield pd.Series([ids + end for i in range(0, len(values), 256) for ids in cache.encode(values[i:i + 256])], dtype=object)

    return corpus.without(docs, "ids").withColumn("ids", encode("text"))


def binary_lengths(tokens: Column, longest: int = SEQUENCE_TOKENS) -> Column:
    """Powers of two, descending and at most ``longest``, that add up to ``tokens``."""
    digits = F.array(*(F.lit(1 << b) for b in reversed(range(longest.bit_length() - 1))))
    full = F.array_repeat(F.lit(longest), F.floor(tokens / longest).cast("int"))
    return F.concat(full, F.filter(digits, lambda d: tokens.bitwiseAND(d) != 0))


def pack(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences; one row per piece.

    Columns: doc_id, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (always 0: a piece is a whole sequence). ``longest`` is a power of two. An empty or null
    text gives one piece that holds the end token. Repeated rows are packed each, as
    separate sequences. Other columns are dropped.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    tokens = (F.length("ids") / ID_BYTES).cast("int")
    # Pieces come largest first, so a piece starts where the larger ones end.
    rest = F.lit(longest - 1)
    start = lambda length, i: F.when(length == longest, i * longest).otherwise(
        F.col("doc_tokens") - F.col("doc_tokens").bitwiseAND(rest).bitwiseAND(2 * length - 1))
    piece = lambda length, i: F.struct(
        start(length, i).cast("long").alias("start"), length.cast("long").alias("length"),
        F.substring("ids", start(length, i) * ID_BYTES + 1, length * ID_BYTES).alias("ids"))
    return (
        tokenize(docs.select("doc_id", "text"), tokenizer)
        .select("doc_id", "ids", tokens.alias("doc_tokens"))
        .withColumn("lengths", binary_lengths(F.col("doc_tokens"), longest))
        .select("doc_id", F.col("doc_tokens").cast("long"), F.explode(F.transform("lengths", piece)).alias("p"))
        .select("doc_id", "p.*", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, ready to be batched.

    Rows go to files by length and a hash of the document, so that the many pieces of
    one length are written by many tasks.
    """
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(64))
    pieces.repartition("length", spread).write.partitionBy("length").parquet(path)
