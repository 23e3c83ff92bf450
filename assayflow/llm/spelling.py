"""Grouping of spelling variants: rare words that are one edit away from a frequent one.

Words are joined by asymmetric q-chunks. A word gives two disjoint chunks, its halves; a
word that is as long, or a letter shorter, gives the positional grams of that length. One
edit leaves a chunk whole, which the other word then has as a gram at the same place, or
one to the left behind a deleted letter. Many words share a chunk such as an ending, so
the rule is applied again to the rest of the word: one half of it is whole, too. What words
must have in common to meet is thus all but a quarter, and only few do by chance. Pairs
that meet are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.session import cut_lineage, ship_package

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word is a variant of a near one that occurs at least so many times as often.
DOMINANCE = 2

# Latin-1 bytes: A-Z become a-z, letters stay, all else becomes a space.
LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
FOLD = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b in LETTERS else 0x20 for b in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and the Latin-1 signs from À to ÿ, with A-Z lower-cased, as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(FOLD).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. Tasks add up their own words first."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(latin_words(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: Column, missing: int) -> Column:
    """What a word shares with words ``missing`` letters longer, whose one edit lies in a given quarter.

    One struct per quarter of the longer word: a hash of the text left and right of it, and its end.
    """
    size = F.length(word) + missing
    half = F.shiftright(size, 1)
    cuts = [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(size - half, 1), size]
    one = F.lit(1)
    return F.array(*(
        F.struct(
            F.xxhash64(size, F.lit(i), F.substring(word, one, a), F.substring(word, b - missing + 1, size - b)).alias("shared"),
            b.alias("stop"),
        ) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that one inserted, deleted or replaced letter tells apart.

    Returns ``word``, ``n``, ``near`` and ``near_n``, every pair in both directions, once.
    """
    chunks = words.select("word", "n", F.inline(_keys(F.col("word"), 0)))
    grams = words.select("word", "n", F.inline(_keys(F.col("word"), 1))).withColumn("shorter", F.lit(True))
    grams = grams.union(chunks.withColumn("shorter", F.lit(False))).withColumnsRenamed({"word": "near", "n": "near_n"}).drop("stop")
    head = lambda name: F.substring(F.col(name), F.lit(1), F.col("stop"))
    pairs = (
        chunks.join(grams, "shared")
        # Of several places where a letter may be missing, the last counts, so that a pair meets once.
        .where((F.col("shorter") & (head("word") != head("near"))) | (~F.col("shorter") & (F.col("word") < F.col("near"))))
        .where(F.levenshtein("word", "near", 1) == 1)
    )
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every row (``word``, ``form``).

    Every round doubles how far a word looks ahead. A form occurs more often than its
    word, so chains are short and have an end.
    """
    ahead = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        step = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(ahead.join(step, "root", "left"))
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ahead


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of all texts by spelling.

    Words are those of ``latin_words`` with at least ``min_letters`` letters and
    ``min_count`` occurrences. Returns ``word``, ``n`` (occurrences), ``n_near`` (words one
    edit away), ``form`` and ``form_n`` (the near word that occurs most often, ties to the
    smaller in code-point order, if it does so at least DOMINANCE times as often as the
    word; else null) and ``root``, the word at the end of the chain of forms, or the word
    itself. Null and empty texts have no words. Only ``text`` is read.
    """
    words = cut_lineage(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.less") >= DOMINANCE * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.less")).alias("form_n")))
    ends = roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
