"""Data-parallel training of the neural regressor.

Rows are spread over ``MLPParams.shards`` partitions, whatever their number. Each epoch is
one Spark job: every shard starts from the broadcast weights and Adam moments and takes
mini-batch steps over its own rows as they stream by, so a task never holds a whole shard.
A shard's batches hold its part of ``batch_size`` rows. The shards also score the incoming
weights on their fitting and validation rows. The driver averages the shards' weights and
moments by their row counts. Validation RMSE is therefore measured one job late, on the
weights that entered the epoch; the patience rule, the best weights and the curve use those
measurements, and one last pass scores the final weights. With one shard this is serial Adam.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.learners.mlp import MLPParams, initial_state
from assayflow.session import cut_lineage, ship_package


def _pack(arrays) -> list:
    return [a.tolist() for a in arrays]


def _unpack(lists) -> list:
    return [np.asarray(a, dtype=np.float64) for a in lists]


def fit_mlp_spark(rows: DataFrame, width: int, params: MLPParams) -> dict:
    """rows: x array<double>, y double, fit boolean."""
    spark = rows.sparkSession
    ship_package(spark)
    place = F.xxhash64(F.lit(params.seed), "x", "y")
    data = cut_lineage(rows.repartition(params.shards, place).sortWithinPartitions(place))
    if data.where(~F.col("fit")).limit(1).count() == 0:
        raise ValueError("validation set is empty: too few rows for the neural learner's split")
    weights, m, v = initial_state(width, params)
    step = 0
    best, best_epoch, best_weights, since = np.inf, -1, weights, 0
    curve = []
    for epoch in range(1, params.max_epochs + 2):
        state = spark.sparkContext.broadcast(json.dumps(
            {"w": _pack(weights), "m": _pack(m), "v": _pack(v), "step": step, "epoch": epoch}
        ))
        p = asdict(params) | {"batch_size": max(1, params.batch_size // params.shards)}

        def run(batches):
            from pyspark import TaskContext

            from assayflow.learners.mlp import MLPParams, forward, local_epoch

            s = json.loads(state.value)
            start = _unpack(s["w"])
            w, m, v, steps = start, _unpack(s["m"]), _unpack(s["v"]), 0
            total = dict(n_fit=0, sse_fit=0.0, n_val=0, sse_val=0.0)
            seed = p["seed"] * 100003 + s["epoch"] * 1009 + TaskContext.get().partitionId()
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                x, y, fit = (np.asarray(batch.column(c).to_pylist()) for c in ("x", "y", "fit"))
                err = (forward(start, x) - y) ** 2
                w, m, v, taken = local_epoch(w, m, v, s["step"] + steps, x[fit], y[fit], MLPParams(**p), seed=seed + steps)
                steps += taken
                total["n_fit"] += int(fit.sum())
                total["sse_fit"] += float(err[fit].sum())
                total["n_val"] += int((~fit).sum())
                total["sse_val"] += float(err[~fit].sum())
            yield pa.RecordBatch.from_pydict({"state": [json.dumps(
                {"w": _pack(w), "m": _pack(m), "v": _pack(v), "steps": steps, **total})]})

        parts = [json.loads(r["state"]) for r in data.mapInArrow(run, "state string").collect()]
        state.unpersist()
        n_fit = sum(q["n_fit"] for q in parts)
        n_val = sum(q["n_val"] for q in parts)
        tr = float(np.sqrt(sum(q["sse_fit"] for q in parts) / n_fit)) if n_fit else float("nan")
        va = float(np.sqrt(sum(q["sse_val"] for q in parts) / n_val)) if n_val else float("nan")
        scored_epoch = epoch - 1
        if scored_epoch >= 1:
            curve.append((scored_epoch, tr, va))
            if va < best - params.min_delta:
                best, best_epoch, best_weights, since = va, scored_epoch, weights, 0
            else:
                since += 1
                if since >= params.patience:
                    break
        if epoch > params.max_epochs:
            break
        total = sum(q["n_fit"] for q in parts) or 1
        avg = lambda key: [sum(q["n_fit"] * np.asarray(q[key][i]) for q in parts) / total for i in range(4)]
        weights, m, v = avg("w"), avg("m"), avg("v")
        step += max(q["steps"] for q in parts)
    return {
        "kind": "mlp", "params": asdict(params), "weights": _pack(best_weights), "curve": curve,
        "best_epoch": best_epoch, "best_val_rmse": float(best), "last_val_rmse": float(curve[-1][2]),
        "epochs_run": len(curve),
    }
