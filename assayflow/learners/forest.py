"""Random forest of histogram trees on bootstrap weights.

Bootstrap draws are Poisson(1) counts per (row, tree) from a seeded hash, so
any task can recompute whether a row was drawn by a tree: training sums them
per unit and tree, and the out-of-bag score uses the rows a tree left out.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayflow.learners.boosting import tree_dict
from assayflow.learners.trees import ArrayHistograms, GrowthParams, apply_bins, bin_edges, grow_tree

# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..7, to draw counts
# by inverse transform from a uniform number.
POISSON1_CDF = (0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975)


@dataclass
class ForestParams:
    n_trees: int = 200
    max_depth: int = 20
    min_split_rows: int = 5
    min_leaf_rows: int = 2
    seed: int = 42
    max_bins: int = 255


def bootstrap_draws(seed: int, row_key: Column, tree: Column) -> Column:
    """Poisson(1) draw count of a row for a tree, from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit("bootstrap"), row_key, tree)
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    expr = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        expr = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def fit_forest(x: np.ndarray, w: np.ndarray, s: np.ndarray, c: np.ndarray, params: ForestParams, edges: list | None = None) -> dict:
    """Grow ``n_trees`` trees. w, s, c are (units, trees): drawn rows, sum of
    drawn targets and distinct drawn rows of each unit for each tree; ``edges`` holds each
    feature's bin edges, if they are known."""
    present = w.sum(axis=1) > 0
    edges = [np.asarray(e, float) for e in edges] if edges is not None else [bin_edges(x[present, j], params.max_bins) for j in range(x.shape[1])]
    xb = apply_bins(x, edges)
    n_bins = max([len(e) + 1 for e in edges] + [2])
    source = ArrayHistograms(xb, n_bins)
    gp = GrowthParams(
        growth="depthwise", max_depth=params.max_depth, reg_lambda=0.0, min_child_weight=1e-12,
        min_leaf_rows=params.min_leaf_rows, min_split_rows=params.min_split_rows,
    )
    trees = []
    for t in range(w.shape[1]):
        tree = grow_tree(source, -s[:, t], w[:, t], c[:, t], gp)
        trees.append(tree_dict(tree, edges))
    return {"kind": "forest", "params": asdict(params), "edges": [e.tolist() for e in edges], "trees": trees}
