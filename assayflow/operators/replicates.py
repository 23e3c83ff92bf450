"""Replicate collapsing and the tables derived from collapsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.text import is_finite, normalize_sequence


def collapse(rows: DataFrame) -> DataFrame:
    """Mean affinity per (cleaned SMILES, raw sequence); every row counts.

    A LigandID on the rows is kept: it is a function of the spelling. Partial
    aggregation merges replicates before the shuffle.
    """
    keys = [c for c in ("ligand_smiles", "site_sequence", "LigandID") if c in rows.columns]
    return rows.groupBy(*keys).agg(
        F.avg("binding_affinity").alias("binding_affinity"),
        F.count(F.lit(1)).alias("n_replicates"),
    )


def dataset_profile(usable: DataFrame) -> DataFrame:
    """Rows, molecules and raw sequences before and after collapsing."""

    def counts(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("LigandID").alias("n_ligands"),
            F.count_distinct("site_sequence").alias("n_sequences"),
        )

    return counts(usable, "rows").unionByName(counts(collapse(usable), "collapsed"))


def reference_sequence(collapsed: DataFrame) -> DataFrame:
    """Most frequent raw sequence among collapsed rows; ties to the smallest string."""
    counts = collapsed.groupBy("site_sequence").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("site_sequence")).limit(1)
    return top.select(
        F.col("site_sequence").alias("ref_seq"),
        normalize_sequence("site_sequence").alias("ref_seq_normalised"),
        "n_rows",
    )


def reference_value(collapsed: DataFrame) -> str:
    """The normalised reference sequence as a Python string (one value)."""
    row = reference_sequence(collapsed).select("ref_seq_normalised").first()
    if row is None:
        raise ValueError("no collapsed rows: cannot choose a reference sequence")
    return row[0]


def ligand_means(collapsed: DataFrame) -> DataFrame:
    """Per molecule: mean of its collapsed rows (a mean of means), counts, smallest spelling."""
    return collapsed.groupBy("LigandID").agg(
        F.min("ligand_smiles").alias("spelling"),
        F.avg("binding_affinity").alias("mean_affinity"),
        F.count(F.lit(1)).alias("n_collapsed"),
        F.count_distinct("ligand_smiles").alias("n_spellings"),
    )


def replicate_agreement(usable: DataFrame) -> DataFrame:
    """Spread of finite replicates for keys measured at least twice."""
    return (
        usable.where(is_finite("binding_affinity"))
        .groupBy("ligand_smiles", "site_sequence")
        .agg(
            F.count(F.lit(1)).alias("n_replicates"),
            F.avg("binding_affinity").alias("mean"),
            F.stddev_pop("binding_affinity").alias("std_pop"),
            (F.max("binding_affinity") - F.min("binding_affinity")).alias("spread"),
        )
        .where(F.col("n_replicates") >= 2)
    )


def ligand_sequence_coverage(collapsed: DataFrame, reference: str) -> DataFrame:
    """Per molecule: distinct normalised sequences, whether the reference is among them, affinity range."""
    norm = normalize_sequence("site_sequence")
    return collapsed.groupBy("LigandID").agg(
        F.min("ligand_smiles").alias("spelling"),
        F.count_distinct(norm).alias("n_sequences"),
        F.max((norm == F.lit(reference)).cast("int")).cast("boolean").alias("has_reference"),
        F.min("binding_affinity").alias("min_affinity"),
        F.max("binding_affinity").alias("max_affinity"),
    ).drop("LigandID")
