"""Feature-importance tables: mean absolute attributions, rankings, families,
per-position rollups and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 20
PROTEIN_PREFIX = "prot_"
POSITION_PATTERN = r"^prot_pos(\d+)_"


def family() -> F.Column:
    return F.when(F.col("feature").startswith(PROTEIN_PREFIX), F.lit("protein")).otherwise(F.lit("ligand"))


def mean_abs_attribution(attributions: DataFrame) -> DataFrame:
    """sum(|value|) / n per feature, n the distinct samples; absent pairs count as 0."""
    a = attributions.dropDuplicates(["sample_id", "feature"])
    n = a.agg(F.count_distinct("sample_id")).first()[0]
    return a.groupBy("feature").agg((F.sum(F.abs("value")) / F.lit(float(n))).alias("mean_abs_shap"))


def _ranked(df: DataFrame, *partition: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.desc("mean_abs_shap"), F.asc("feature")) if partition else Window.orderBy(
        F.desc("mean_abs_shap"), F.asc("feature")
    )
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def importance_rankings(importance: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Lists 'all', 'top', 'ligand' and 'protein', each ranked from 1.

    One row per feature goes in, so the lists are as long as the feature
    vocabulary (thousands), not the data; each list is ranked in its own window
    partition.
    """
    fam = importance.withColumn("family", family())
    lists = fam.select(
        "feature", "mean_abs_shap", F.explode(F.array(F.lit("all"), F.col("family"))).alias("list")
    )
    ranked = _ranked(lists, "list")
    top = ranked.where((F.col("list") == "all") & (F.col("rank") <= top_n)).withColumn("list", F.lit("top"))
    return ranked.unionByName(top).select("list", "rank", "feature", "mean_abs_shap")


def position_importance(importance: DataFrame) -> DataFrame:
    """Sum and mean of mean_abs_shap per active-site position of prot_pos<i>_* features."""
    return (
        importance.where(F.col("feature").rlike(POSITION_PATTERN))
        .groupBy(F.regexp_extract("feature", POSITION_PATTERN, 1).cast("int").alias("position"))
        .agg(F.sum("mean_abs_shap").alias("mean_abs_shap_sum"), F.avg("mean_abs_shap").alias("mean_abs_shap_mean"))
    )


def importance_summary(attributions: DataFrame, rankings: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """One row: sample and feature counts, the top names overall and per family, family sizes."""
    a = attributions.dropDuplicates(["sample_id", "feature"])
    counts = a.agg(F.count_distinct("sample_id").alias("n_samples"), F.count_distinct("feature").alias("n_features"))

    def names(lst: str) -> F.Column:
        sel = F.when((F.col("list") == lst) & (F.col("rank") <= top_n), F.struct("rank", "feature"))
        return F.transform(F.array_sort(F.collect_list(sel)), lambda s: s["feature"])

    lists = rankings.agg(
        names("all").alias("top_features"),
        names("ligand").alias("top_ligand_features"),
        names("protein").alias("top_protein_features"),
        F.count_if(F.col("list") == "ligand").alias("total_ligand_features"),
        F.count_if(F.col("list") == "protein").alias("total_protein_features"),
    )
    c = counts.first()
    return lists.select(
        F.lit(c["n_samples"]).cast("long").alias("n_samples"),
        F.lit(c["n_features"]).cast("long").alias("n_features"),
        F.lit(top_n).cast("int").alias("top_n"),
        "top_features", "top_ligand_features", "top_protein_features",
        "total_ligand_features", "total_protein_features",
    )


def write_rankings(rankings: DataFrame, positions: DataFrame, path: str) -> None:
    """One ranked CSV per list, and one for positions when it is not empty."""
    for lst in ("all", "top", "ligand", "protein"):
        (rankings.where(F.col("list") == lst).orderBy("rank").select("feature", "mean_abs_shap")
         .coalesce(1).write.option("header", True).csv(f"{path}/{lst}"))
    if positions.limit(1).count() > 0:
        (positions.orderBy(F.desc("mean_abs_shap_sum"), "position").coalesce(1)
         .write.option("header", True).csv(f"{path}/positions"))


def write_summary(summary: DataFrame, path: str) -> None:
    summary.coalesce(1).write.json(path)


def top_descriptors(kept: DataFrame, files: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` best-scoring names of each importance file; repeated rows may fill two ranks.

    ``files`` lists every file name; a file with no kept rows is an error.
    """
    ranked = _ranked(kept, "file_name").where(F.col("rank") <= top_n)
    empty = files.select("file_name").distinct().join(kept.select("file_name").distinct(), "file_name", "left_anti")
    bad = [r[0] for r in empty.limit(10).collect()]
    if bad:
        raise ValueError(f"importance files without usable rows: {bad}")
    return ranked.select("file_name", "rank", "feature")


def leading_ligand_features(kept: DataFrame, top_n: int = TOP_N) -> list[str]:
    """Names of the ``top_n`` best rows that are not about the protein, best first, each once."""
    top = kept.where(~F.col("feature").startswith(PROTEIN_PREFIX)).orderBy(F.desc("mean_abs_shap"), "feature").limit(top_n)
    return list(dict.fromkeys(r["feature"] for r in top.collect()))


def split_importance_families(kept: DataFrame) -> DataFrame:
    """Each file's kept rows split into ligand and protein families, ranked within each."""
    fam = kept.withColumn("family", family())
    return _ranked(fam, "file_name", "family").select("file_name", "family", "rank", "feature", "mean_abs_shap")
