"""The Spark-aggregated tree path grows the same trees as the in-task path."""

import numpy as np
import pyspark.sql.functions as F

from assayflow.learners.boosting import BoostParams, fit_boosted
from assayflow.learners.forest import ForestParams, fit_forest
from assayflow.learners.spark_trees import fit_boosted_spark, fit_forest_spark


def _units(n=120, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, size=(n, 3)).astype(float)
    y = x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.2, size=n)
    valid = np.arange(n) % 5 == 0
    return x, y, valid


def test_boosted_spark_matches_in_task(spark):
    x, y, valid = _units()
    stats = dict(
        n_fit=np.where(valid, 0.0, 1.0), s_fit=np.where(valid, 0.0, y), ss_fit=np.where(valid, 0.0, y * y),
        n_val=np.where(valid, 1.0, 0.0), s_val=np.where(valid, y, 0.0), ss_val=np.where(valid, y * y, 0.0),
    )
    for growth, depth, leaves in (("depthwise", 3, None), ("symmetric", 3, None), ("leafwise", None, 6)):
        params = BoostParams(growth, 4, 0.3, depth, leaves, 1.0, 1.0, 1.0, 100)
        local = fit_boosted(x, stats, params)
        rows = [(x[i].tolist(), *(float(stats[k][i]) for k in stats)) for i in range(len(y))]
        units = spark.createDataFrame(rows, "x array<double>, n_fit double, s_fit double, ss_fit double, "
                                            "n_val double, s_val double, ss_val double").repartition(3)
        remote = fit_boosted_spark(units, 3, params)
        assert remote["rounds_run"] == local["rounds_run"], growth
        for a, b in zip(local["trees"], remote["trees"]):
            assert a["feature"] == b["feature"] and a["threshold"] == b["threshold"], growth
            assert np.allclose(a["value"], b["value"]), growth


def test_forest_spark_matches_in_task(spark):
    x, y, _ = _units(80)
    rng = np.random.default_rng(2)
    w = rng.poisson(1.0, size=(len(y), 3)).astype(float)
    s, c = w * y[:, None], (w > 0).astype(float)
    params = ForestParams(n_trees=3, max_depth=4)
    local = fit_forest(x, w, s, c, params)
    rows = [(x[i].tolist(), w[i].tolist(), s[i].tolist(), c[i].tolist()) for i in range(len(y))]
    units = spark.createDataFrame(rows, "x array<double>, w array<double>, s array<double>, c array<double>")
    remote = fit_forest_spark(units.withColumn("x", F.col("x")), 3, params)
    for a, b in zip(local["trees"], remote["trees"]):
        assert a["feature"] == b["feature"] and a["threshold"] == b["threshold"]
        assert np.allclose(a["value"], b["value"])


def test_mlp_spark_one_shard_equals_serial_adam_and_learns(spark):
    from assayflow.learners.mlp import MLPParams, fit_mlp, predict_mlp
    from assayflow.learners.spark_mlp import fit_mlp_spark

    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 4))
    y = x[:, 0] - x[:, 1] ** 2 + rng.normal(scale=0.1, size=300)
    fit = np.arange(300) % 6 != 0
    params = MLPParams(max_epochs=40, patience=5)
    rows = spark.createDataFrame([(x[i].tolist(), float(y[i]), bool(fit[i])) for i in range(300)],
                                 "x array<double>, y double, fit boolean")
    model = fit_mlp_spark(rows, 4, params)
    assert model["best_val_rmse"] < y[~fit].std()
    pred = predict_mlp(model, x[~fit])
    assert np.isclose(np.sqrt(np.mean((pred - y[~fit]) ** 2)), model["best_val_rmse"])
    serial = fit_mlp(x[fit], y[fit], x[~fit], y[~fit], params)
    assert abs(serial["best_val_rmse"] - model["best_val_rmse"]) < 0.5
