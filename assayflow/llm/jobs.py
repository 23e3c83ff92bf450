"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and works on the whole table it names. Model files
are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm import chat, corpus, html_text, language, minhash, neighbours, packing, pieces, quality, repeats, search, simhash, toxicity
from assayflow.session import ship_package
from assayflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents as sequences of at most 4096 tokens, with a checksum of their ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether they decode to the text again."""
    vocabulary = pieces.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, vocabulary).select("doc_id", "ids", F.size("ids").alias("n_ids"), "exact")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = corpus.held_out(F.col("doc_id"))
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the whole text of every twentieth document best."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search.search(docs, docs.where("doc_id % 20 = 0"), k=10)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", corpus.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, model).select("doc_id", corpus.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and digests what the output says.

    Turns and the text under the loss mask are read back from the formatted text. The
    parts of a conversation are hashed in order as they stream by, one at a time.
    """
    ship_package(turns.sparkSession)
    formatted = chat.format_events(chat.message_events(turns))
    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        .select("conv_id", "formatted", "loss_spans")
        .mapInPandas(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )


def shared_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have at least four fifths of their word shingles in common."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return repeats.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, n, loss, size, turns_hash, loss_hash = None, 0, 0, 0, None, None
    row = lambda: [conv, n, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), size]
    for batch in batches:
        done = []
        for conv_id, formatted, spans in batch.itertuples(index=False, name=None):
            if conv_id != conv:
                if turns_hash:
                    done.append(row())
                conv, n, loss, size, turns_hash, loss_hash = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, text in chat.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                n += 1
            for span in spans:
                text = chat.unescape(formatted[span["start"]:span["start"] + span["length"]])
                loss_hash.update(text.encode("utf-8", "surrogatepass"))
                loss += len(text)
            size += len(formatted)
        yield pd.DataFrame(done, columns=names)
    if turns_hash:
        yield pd.DataFrame([row()], columns=names)
