"""A training-data pipeline over the ``documents`` table of a data folder.

Language identification, toxicity filtering, near-duplicate removal and packing follow
each other. Every stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm import corpus, language, packing, simhash, toxicity
from assayflow.llm.jobs import tokenizer_file
from assayflow.session import scratch_path
from assayflow.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or with a narrow margin go."""
    model = language.fit(docs.where(~corpus.held_out(F.col("doc_id"))))
    return language.identify(docs, model).where("not rejected").select(docs.columns)


def civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.one_per_group(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identified),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_path(spark, 'pipeline')}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
