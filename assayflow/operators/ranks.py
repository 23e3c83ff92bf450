"""Exact ranks, medians and bin edges of any number of values per key.

Values are sorted by range over the tasks, and a value's rank is the number of values in
earlier ranges plus its place in its own, so no task or buffer holds all values of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.session import cut_lineage


def with_ranks(values: DataFrame, key: str) -> DataFrame:
    """Add to distinct (``key``, value) rows that each stand for ``w`` rows: ``upto``, the rows
    up to and including the value; ``total``, the key's rows; ``n_values``, its distinct values."""
    ranged = cut_lineage(values.select(key, "value", "w").repartitionByRange(key, "value").withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy(key, "_range").agg(F.sum("w").alias("_n"), F.count("*").alias("_d"))
    whole = Window.partitionBy(key)
    offsets = sizes.select(
        key, "_range",
        (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias("total"), F.sum("_d").over(whole).alias("n_values"),
    )
    inside = F.sum("w").over(Window.partitionBy(key, "_range").orderBy("value"))
    return (
        ranged.withColumn("_inside", inside).join(offsets, [key, "_range"])
        .select(key, "value", "w", (F.col("_before") + F.col("_inside")).alias("upto"), "total", "n_values")
    )


def medians(values: DataFrame, key: str) -> DataFrame:
    """``key`` and the ``median`` of its values, each counted ``w`` times; the mean of the two
    middle values of an even number."""
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return with_ranks(values, key).groupBy(key).agg(((at(low) + at(high)) / 2).alias("median"))


def bin_edges(values: DataFrame, key: str, max_bins: int) -> DataFrame:
    """``key`` and the upper edges (``value``) of at most ``max_bins`` bins: every value but the
    largest where so few are distinct, else those at which another 1/``max_bins`` of the rows is full."""
    full = lambda rows: F.floor(rows * max_bins / F.col("total"))
    few = F.col("n_values") <= max_bins
    passed = full(F.col("upto")) > full(F.col("upto") - F.col("w"))
    return with_ranks(values, key).where((F.col("upto") < F.col("total")) & (few | passed)).select(key, "value")
