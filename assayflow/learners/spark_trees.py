"""Tree learners on unit tables too large for one task.

The same growth rules and split choice as ``learners.trees``, but every
histogram is a Spark aggregation: units are exploded to (node, feature, bin)
and summed with partial aggregation, so each level costs one shuffle of at
most nodes x features x bins rows, and only those histograms reach the driver
(as in MLlib's tree learners). Units keep their current node in a column;
predictions live in a column updated after every tree, and lineage is cut with
a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.learners.boosting import BoostParams, tree_dict
from assayflow.learners.forest import ForestParams
from assayflow.learners.trees import GrowthParams, grow_tree
from assayflow.functions.text import is_finite
from assayflow.operators.ranks import bin_edges
from assayflow.session import cut_lineage

CHECKPOINT_EVERY = 10


def spark_bin_edges(units: DataFrame, width: int, max_bins: int) -> list[np.ndarray]:
    """Upper bin edges of every feature (at most ``max_bins``, all exact) over ``units``."""
    values = (
        units.select(F.posexplode("x").alias("feature", "value")).where(is_finite("value"))
        .groupBy("feature", "value").agg(F.count("*").alias("w"))
    )
    edges: list[list[float]] = [[] for _ in range(width)]
    for feature, value in bin_edges(values, "feature", max_bins).collect():
        edges[feature].append(value)
    return [np.array(sorted(e), dtype=np.float64) for e in edges]


def bin_column(edges: list[np.ndarray]) -> Column:
    """Bin index of every feature: the number of edges strictly below the value."""
    lit_edges = F.array(*[F.array(*[F.lit(float(e)) for e in es]).cast("array<double>") for es in edges])
    return F.transform("x", lambda v, i: F.size(F.filter(F.element_at(lit_edges, i + 1), lambda e: e < v)))


class SparkHistograms:
    """Histogram source over a DataFrame of binned units (column ``xb``)."""

    def __init__(self, units: DataFrame, n_features: int, n_bins: int):
        self.base = units
        self.n_features = n_features
        self.n_bins = n_bins
        self.df = units.withColumn("node", F.lit(0))
        self.pending: list[tuple[int, int, int, int, int]] = []

    def reset(self, g: Column, h: Column, c: Column) -> None:
        self.g, self.h, self.c = g, h, c
        self.df = self.base.withColumn("node", F.lit(0))
        self.pending = []

    def split(self, node: int, f: int, b: int, li: int, ri: int) -> None:
        self.pending.append((node, f, b, li, ri))

    def _apply(self) -> None:
        if not self.pending:
            return
        expr = F.col("node")
        for node, f, b, li, ri in reversed(self.pending):
            expr = F.when(
                F.col("node") == node, F.when(F.col("xb")[f] <= b, F.lit(li)).otherwise(F.lit(ri))
            ).otherwise(expr)
        self.df = self.df.withColumn("node", expr)
        self.pending = []

    def node_column(self) -> Column:
        self._apply()
        return F.col("node")

    def histograms(self, nodes: list[int]) -> tuple:
        self._apply()
        K, Fn, B = len(nodes), self.n_features, self.n_bins
        slot = {n: k for k, n in enumerate(nodes)}
        hist = [np.zeros((K, Fn, B)) for _ in range(3)]
        rows = (
            self.df.where(F.col("node").isin(nodes))
            .select("node", F.posexplode("xb").alias("f", "b"), self.g.alias("g"), self.h.alias("h"), self.c.alias("c"))
            .groupBy("node", "f", "b")
            .agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.sum("c").alias("c"))
            .collect()
        )
        for r in rows:
            k = slot[r["node"]]
            hist[0][k, r["f"], r["b"]] = r["g"]
            hist[1][k, r["f"], r["b"]] = r["h"]
            hist[2][k, r["f"], r["b"]] = r["c"]
        return tuple(hist)


def _leaf_values(tree) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in tree.value]), F.col("node") + 1)


def fit_boosted_spark(units: DataFrame, width: int, params: BoostParams, edges: list | None = None) -> dict:
    """Boost on a unit table (x, n_fit, s_fit, ss_fit, n_val, s_val, ss_val) with Spark histograms."""
    edges = spark_bin_edges(units.where("n_fit > 0"), width, params.max_bins) if edges is None else edges
    n_bins = max([len(e) + 1 for e in edges] + [2])
    totals = units.agg(F.sum("n_fit").alias("n"), F.sum("s_fit").alias("s"), F.sum("n_val").alias("nv")).first()
    base = float(totals["s"] / totals["n"]) if totals["n"] else 0.0
    has_valid = (totals["nv"] or 0) > 0
    state = cut_lineage(units.withColumn("xb", bin_column(edges)).withColumn("pred", F.lit(base)))
    gp = params.growth_params()
    trees, curve = [], []
    best, best_round = np.inf, -1
    for r in range(params.n_rounds):
        source = SparkHistograms(state, width, n_bins)
        g = F.col("n_fit") * F.col("pred") - F.col("s_fit")
        tree = grow_tree(source, g, F.col("n_fit"), F.col("n_fit"), gp)
        tree.value = [v * params.learning_rate for v in tree.value]
        source.node_column()
        updated = source.df.withColumn("pred", F.col("pred") + _leaf_values(tree)).drop("node")
        previous = state
        state = cut_lineage(updated) if (r + 1) % CHECKPOINT_EVERY == 0 else updated.cache()
        p = F.col("pred")
        m = state.agg(
            F.sum(F.col("n_fit") * p * p - 2 * p * F.col("s_fit") + F.col("ss_fit")).alias("fe"),
            F.sum("n_fit").alias("fn"),
            F.sum(F.col("n_val") * p * p - 2 * p * F.col("s_val") + F.col("ss_val")).alias("ve"),
            F.sum("n_val").alias("vn"),
        ).first()
        previous.unpersist()
        tr = float(np.sqrt(max(m["fe"] / m["fn"], 0.0))) if m["fn"] else float("nan")
        va = float(np.sqrt(max(m["ve"] / m["vn"], 0.0))) if m["vn"] else float("nan")
        trees.append(tree)
        curve.append((r, tr, va))
        if has_valid:
            if va < best:
                best, best_round = va, r
            elif r - best_round >= params.patience:
                break
        if len(tree.feature) == 1 and abs(tree.value[0]) < 1e-15:
            break
    kept = trees[: best_round + 1] if has_valid else trees
    return {
        "kind": "boosted", "params": asdict(params), "base": base, "edges": [e.tolist() for e in edges],
        "trees": [tree_dict(t, edges) for t in kept], "curve": curve,
        "best_round": best_round if has_valid else len(trees) - 1, "rounds_run": len(trees),
    }


def fit_forest_spark(units: DataFrame, width: int, params: ForestParams, edges: list | None = None) -> dict:
    """Grow the forest tree by tree on a unit table (x, w[], s[], c[]) with Spark histograms."""
    edges = spark_bin_edges(units.where(F.exists("w", lambda v: v > 0)), width, params.max_bins) if edges is None else edges
    n_bins = max([len(e) + 1 for e in edges] + [2])
    state = cut_lineage(units.withColumn("xb", bin_column(edges)))
    gp = GrowthParams(
        growth="depthwise", max_depth=params.max_depth, reg_lambda=0.0, min_child_weight=1e-12,
        min_leaf_rows=params.min_leaf_rows, min_split_rows=params.min_split_rows,
    )
    trees = []
    for t in range(params.n_trees):
        source = SparkHistograms(state, width, n_bins)
        tree = grow_tree(source, -F.col("s")[t], F.col("w")[t], F.col("c")[t], gp)
        trees.append(tree_dict(tree, edges))
    return {"kind": "forest", "params": asdict(params), "edges": [e.tolist() for e in edges], "trees": trees}
