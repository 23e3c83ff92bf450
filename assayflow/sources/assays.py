"""Reading raw assay exports.

Export tools leave row-index columns behind (``Unnamed: 0`` from pandas,
``_c0`` from headerless CSV, ``file_row_index`` from the lab system); they carry
no meaning and are dropped. The three modelling columns must exist with their
exact names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.sources.tables import ASSAYS, REQUIRED, require_columns

# Cell texts that mean "no value" in CSV exports, compared in lower case.
NA_TOKENS = ("", "na", "n/a", "null", "none", "#n/a")
_INDEX_COLUMN = re.compile(r"^(Unnamed.*|_c\d+|file_row_index)$")


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop columns left by export tools as row indexes."""
    drop = [c for c in df.columns if _INDEX_COLUMN.match(c)]
    return df.drop(*drop) if drop else df


def read_assays(spark: SparkSession, path: str) -> DataFrame:
    """Read an assay export (Parquet, or CSV with a header) without inference.

    CSV cells arrive as strings and are cast to the declared types, so text such
    as ``NaN`` or ``inf`` becomes a double rather than staying text.
    """
    if path.endswith(".csv") or path.endswith(".csv/"):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.parquet(path)
    return raw


def load_assays(source: DataFrame) -> DataFrame:
    """Drop index columns, require the modelling columns and type every column.

    Every input row is kept as it is (re-sent copies included); NULL, NaN and
    infinite affinities are kept.
    """
    df = drop_index_columns(source)
    require_columns(df, REQUIRED["assays"])
    typed = []
    declared = {f.name: f.dataType for f in ASSAYS.fields}
    for c in df.columns:
        if c in declared and df.schema[c].dataType != declared[c]:
            text = F.col(c).cast("string")
            missing = F.lower(F.trim(text)).isin(*NA_TOKENS)
            typed.append(F.when(missing, F.lit(None)).otherwise(text.try_cast(declared[c])).cast(declared[c]).alias(c))
        else:
            typed.append(F.col(c))
    return df.select(*typed)


def deduplicate_measurements(assays: DataFrame) -> DataFrame:
    """One row per measurement_id; re-sent copies are identical, so any copy serves.

    A hash aggregate on the id with map-side partial aggregation: copies are
    merged before the shuffle.
    """
    return drop_index_columns(assays).dropDuplicates(["measurement_id"])
