"""Replaying stopping rules on logged training curves.

Each run's epochs form one bounded list (a run logs at most its round budget),
folded with ``F.aggregate`` in epoch order: the state carries the best loss, its
epoch, the epochs waited and where the run stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOSTER_PATIENCE = {"xgb": 100, "lgbm": 200, "catboost": 100}
MLP_PATIENCE = 30
MLP_MIN_DELTA = 1e-6


RUN = ("run_id", "learner", "stage")


def _epochs(curves: DataFrame) -> DataFrame:
    """One row per (run, epoch): the loss logged last; of several at one time the
    lowest, NaN only if there is no other (Spark sorts NaN above all numbers)."""
    last = F.min(F.struct((-F.unix_micros("logged_at")).alias("t"), "val_rmse"))["val_rmse"]
    return curves.groupBy(*RUN, "epoch").agg(last.alias("val_rmse"))


def _fold(curves: DataFrame, patience: F.Column, min_delta: float, by_epoch: bool) -> DataFrame:
    """Replay every run. It stops ``patience`` epochs above the best one
    (``by_epoch``), or after so many logged epochs without a gain."""
    runs = _epochs(curves).groupBy(*RUN).agg(
        F.array_sort(F.collect_list(F.struct("epoch", "val_rmse"))).alias("curve")
    )
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("wait"),
        F.lit(None).cast("int").alias("stop"),
        F.lit(None).cast("double").alias("stop_val"),
        F.lit(None).cast("int").alias("last"),
        F.lit(None).cast("double").alias("last_val"),
    )

    def step(s, e):
        done = s["stop"].isNotNull()
        v = e["val_rmse"]
        improves = v.isNotNull() & ~F.isnan(v) & (v < s["best"] - F.lit(min_delta))
        wait = F.when(improves, F.lit(0)).otherwise(s["wait"] + 1)
        late = e["epoch"] - s["best_epoch"] >= patience if by_epoch else wait >= patience
        stops = ~improves & F.coalesce(late, F.lit(False))
        return F.when(done, s).otherwise(F.struct(
            F.when(improves, v).otherwise(s["best"]).alias("best"),
            F.when(improves, e["epoch"]).otherwise(s["best_epoch"]).alias("best_epoch"),
            wait.alias("wait"),
            F.when(stops, e["epoch"]).alias("stop"),
            F.when(stops, v).alias("stop_val"),
            e["epoch"].alias("last"),
            v.alias("last_val"),
        ))

    folded = runs.withColumn("s", F.aggregate("curve", init, step))
    return folded.select(
        "run_id", "learner", "stage",
        F.col("s.best_epoch").alias("best_epoch"),
        F.when(F.col("s.best_epoch").isNotNull(), F.col("s.best")).alias("best_val_rmse"),
        F.coalesce(F.col("s.stop"), F.col("s.last")).alias("stop_epoch"),
        F.when(F.col("s.stop").isNotNull(), F.col("s.stop_val")).otherwise(F.col("s.last_val")).alias("last_val_rmse"),
    )


def early_stopping_point(curves: DataFrame) -> DataFrame:
    """Boosted runs: best round (strictly lower loss replaces), stop round and trees kept.

    A run is one (run_id, learner, stage)."""
    boosted = curves.where(F.col("learner").isin(*BOOSTER_PATIENCE))
    patience = F.coalesce(*[F.when(F.col("learner") == k, F.lit(v)) for k, v in BOOSTER_PATIENCE.items()])
    out = _fold(boosted, patience, 0.0, by_epoch=True)
    trees = F.when(F.col("learner") == "lgbm", F.col("best_epoch")).otherwise(F.col("best_epoch") + 1)
    return out.select(*RUN, "best_epoch", "best_val_rmse", "stop_epoch", trees.alias("trees_kept"))


def patience_stop_epoch(curves: DataFrame) -> DataFrame:
    """Neural runs: an epoch improves only if val < best - 1e-6; stop after 30 without.

    A run is one run_id with all its rows, named by its most frequent stage."""
    neural = curves.where(F.col("learner") == "mlp")
    names = neural.groupBy("run_id").agg(F.mode("stage", True).alias("stage"))
    out = _fold(neural.drop("stage").join(names, "run_id"), F.lit(MLP_PATIENCE), MLP_MIN_DELTA, by_epoch=False)
    return out.select("run_id", "stage", "best_epoch", "best_val_rmse", "stop_epoch", "last_val_rmse")
