"""Regression metric aggregates (one pass, partial aggregation friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_aggs(y: str = "y_test", pred: str = "y_pred") -> list[Column]:
    """n, SSE, SST (n * population variance of y) and SAE as aggregate columns."""
    err = F.col(y) - F.col(pred)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.sum(F.abs(err)).alias("_sae"),
    ]


def r2() -> Column:
    """1 - SSE/SST; a constant target scores 1 when exact, else 0."""
    return (
        F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )


def rmse() -> Column:
    return F.sqrt(F.col("_sse") / F.col("_n"))


def mae() -> Column:
    return F.col("_sae") / F.col("_n")


def finalize(*keep: str) -> list[Column]:
    return [F.col(k) for k in keep] + [r2().alias("R2"), rmse().alias("RMSE"), mae().alias("MAE")]
