"""Feature selection and scaling over training rows.

Stage A features are imputed descriptors (one value per collapsed row), Stage B
features are sequence deltas (one value per distinct sequence). Both reduce to
weighted (feature, value, count) tables first, so statistics over hundreds of
millions of rows aggregate a few thousand distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.text import normalize_sequence
from assayflow.session import cut_lineage


def weighted_values(collapsed: DataFrame, imputed: DataFrame, deltas: DataFrame) -> DataFrame:
    """stage, feature, value, w: how many training rows carry each value."""
    a = (
        imputed.join(collapsed.select("ligand_smiles", "site_sequence"), ["ligand_smiles", "site_sequence"], "left_semi")
        .groupBy(F.col("descriptor").alias("feature"), "value")
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("stage", F.lit("A"))
    )
    seq_counts = collapsed.groupBy(normalize_sequence("site_sequence").alias("sequence")).agg(
        F.count(F.lit(1)).alias("n")
    )
    b = (
        deltas.join(seq_counts, "sequence")
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("w"))
        .withColumn("stage", F.lit("B"))
    )
    # Both selection and scaling read this table several times.
    return cut_lineage(a.unionByName(b))


def constant_feature_filter(collapsed: DataFrame, imputed: DataFrame, deltas: DataFrame) -> DataFrame:
    """stage, feature, kept: a feature is kept when it takes two or more distinct
    non-null values over the training rows. Keeping nothing in a stage fails."""
    wv = weighted_values(collapsed, imputed, deltas)
    out = wv.groupBy("stage", "feature").agg(
        (F.count_distinct(F.when(F.col("value").isNotNull(), F.col("value"))) >= 2).alias("kept")
    )
    kept = {r["stage"]: r["n"] for r in out.groupBy("stage").agg(F.count_if("kept").alias("n")).collect()}
    empty = [s for s in ("A", "B") if kept.get(s, 0) == 0]
    if empty:
        raise ValueError(f"no non-constant feature in stage(s) {empty}")
    return out


def standardize(collapsed: DataFrame, imputed: DataFrame, deltas: DataFrame, kept: DataFrame) -> DataFrame:
    """stage, feature, mean, std (population) of each kept feature over training rows."""
    wv = weighted_values(collapsed, imputed, deltas).where(F.col("value").isNotNull()).join(
        kept.where("kept").select("stage", "feature"), ["stage", "feature"], "left_semi"
    )
    means = wv.groupBy("stage", "feature").agg(
        (F.sum(F.col("value") * F.col("w")) / F.sum("w")).alias("mean"), F.sum("w").alias("n")
    )
    dev = wv.join(means, ["stage", "feature"]).groupBy("stage", "feature", "mean", "n").agg(
        F.sum(F.col("w") * (F.col("value") - F.col("mean")) ** 2).alias("ss")
    )
    return dev.select("stage", "feature", "mean", F.sqrt(F.col("ss") / F.col("n")).alias("std"))
