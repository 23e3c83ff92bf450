"""Declared schemas of the assay tables and a reader that applies them.

Reading with a declared schema avoids footer inference on every file at scale
and fails fast when an export drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ASSAYS = T.StructType([
    T.StructField("measurement_id", T.LongType()),
    T.StructField("ligand_smiles", T.StringType()),
    T.StructField("site_sequence", T.StringType()),
    T.StructField("binding_affinity", T.DoubleType()),
    T.StructField("file_row_index", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LIGAND_DESCRIPTOR_VALUES = T.StructType([
    T.StructField("SMILES", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])

MEMBER_PREDICTIONS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("SMILES", T.StringType()),
    T.StructField("ActiveSiteSeq", T.StringType()),
    T.StructField("LigandID", T.StringType()),
    T.StructField("y_test", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
    T.StructField("pred_baseline_ligand", T.DoubleType()),
    T.StructField("pred_residual_mutation", T.DoubleType()),
    T.StructField("split", T.StringType()),
])

ATTRIBUTIONS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TRAINING_CURVES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("learner", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("val_rmse", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

IMPORTANCE_SCORES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean_abs_shap", T.StringType()),
])

LEARNER_SETTINGS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("learner", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "assays": ASSAYS,
    "ligand_descriptor_values": LIGAND_DESCRIPTOR_VALUES,
    "member_predictions": MEMBER_PREDICTIONS,
    "attributions": ATTRIBUTIONS,
    "training_curves": TRAINING_CURVES,
    "importance_scores": IMPORTANCE_SCORES,
    "learner_settings": LEARNER_SETTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Columns that a table's files must hold; others may be missing and read as null.
REQUIRED = {
    "assays": ("ligand_smiles", "site_sequence", "binding_affinity"),
    "importance_scores": ("feature", "mean_abs_shap"),
}


def require_columns(df: DataFrame, names) -> None:
    """Fail, naming every missing column (case-sensitive)."""
    missing = [n for n in names if n not in set(df.columns)]
    if missing:
        raise ValueError(f"missing required columns: {missing}; found: {df.columns}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    A declared schema would turn a missing column into nulls, so the files' own
    columns are checked first.
    """
    path, schema = table_path(data_dir, name), SCHEMAS.get(name)
    if name in REQUIRED:
        require_columns(spark.read.parquet(path), REQUIRED[name])
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
