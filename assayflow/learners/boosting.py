"""Gradient-boosted trees with squared loss and early stopping.

A unit carries, for its fitting rows, count ``n``, target sum ``s`` and sum of
squares ``ss``, and the same three for its validation rows. All rows of a unit
share the unit's prediction, so the squared-loss gradient sum of a unit is
``n * pred - s`` and the validation error is
``sum(n_v * pred^2 - 2 * pred * s_v + ss_v) / sum(n_v)``: exact, whatever the
number of rows behind a unit.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np

from assayflow.learners.trees import ArrayHistograms, GrowthParams, apply_bins, bin_edges, grow_tree


@dataclass
class BoostParams:
    growth: str = "depthwise"
    n_rounds: int = 1000
    learning_rate: float = 0.1
    max_depth: int | None = 6
    max_leaves: int | None = None
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    min_leaf_rows: float = 1.0
    patience: int = 100
    max_bins: int = 255

    def growth_params(self) -> GrowthParams:
        return GrowthParams(
            growth=self.growth, max_depth=self.max_depth, max_leaves=self.max_leaves, reg_lambda=self.reg_lambda,
            min_child_weight=self.min_child_weight, min_leaf_rows=self.min_leaf_rows,
            min_split_rows=2 * max(self.min_leaf_rows, 1.0),
        )


# Defaults of the three boosted learners: depth-wise trees (depth 6, rate 0.1,
# L2 1, 1000 rounds, patience 100), leaf-wise trees (31 leaves, 20 rows per
# leaf, rate 0.05, no L2, 5000 rounds, patience 200) and symmetric trees
# (depth 6, rate 0.1, L2 3, 1000 rounds, patience 100).
PRESETS = {
    "depthwise": BoostParams("depthwise", 1000, 0.1, 6, None, 1.0, 1.0, 1.0, 100),
    "leafwise": BoostParams("leafwise", 5000, 0.05, None, 31, 0.0, 1e-3, 20.0, 200),
    "symmetric": BoostParams("symmetric", 1000, 0.1, 6, None, 3.0, 0.0, 0.0, 100),
}


def _rmse(pred, n, s, ss):
    total = n.sum()
    if total <= 0:
        return float("nan")
    return float(np.sqrt(max((n * pred * pred - 2 * pred * s + ss).sum() / total, 0.0)))


def fit_boosted(x: np.ndarray, stats: dict, params: BoostParams, edges: list | None = None) -> dict:
    """Boost on units. ``stats`` holds arrays n_fit, s_fit, ss_fit, n_val,
    s_val, ss_val; ``edges`` holds each feature's bin edges, if they are known.
    Returns the model as plain lists (JSON-ready)."""
    edges = [np.asarray(e, float) for e in edges] if edges is not None else [bin_edges(x[stats["n_fit"] > 0, j], params.max_bins) for j in range(x.shape[1])]
    xb = apply_bins(x, edges)
    n_bins = max([len(e) + 1 for e in edges] + [2])
    source = ArrayHistograms(xb, n_bins)
    gp = params.growth_params()
    n, s, ss = stats["n_fit"], stats["s_fit"], stats["ss_fit"]
    nv, sv, ssv = stats["n_val"], stats["s_val"], stats["ss_val"]
    has_valid = nv.sum() > 0
    base = float(s.sum() / n.sum()) if n.sum() > 0 else 0.0
    pred = np.full(x.shape[0], base)
    trees, curve = [], []
    best, best_round = np.inf, -1
    for r in range(params.n_rounds):
        tree = grow_tree(source, n * pred - s, n, n, gp)
        tree.value = [v * params.learning_rate for v in tree.value]
        pred = pred + np.asarray(tree.value)[source.node_of]
        trees.append(tree)
        tr, va = _rmse(pred, n, s, ss), _rmse(pred, nv, sv, ssv)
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
        "kind": "boosted",
        "params": asdict(params),
        "base": base,
        "edges": [e.tolist() for e in edges],
        "trees": [tree_dict(t, edges) for t in kept],
        "curve": curve,
        "best_round": best_round if has_valid else len(trees) - 1,
        "rounds_run": len(trees),
    }


def tree_dict(tree, edges) -> dict:
    thresholds = [float(edges[f][b]) if f >= 0 else None for f, b in zip(tree.feature, tree.bin)]
    return {
        "feature": list(map(int, tree.feature)), "threshold": thresholds,
        "left": list(map(int, tree.left)), "right": list(map(int, tree.right)),
        "value": list(map(float, tree.value)), "cover": list(map(float, tree.cover)),
    }


def predict_tree(t: dict, x: np.ndarray) -> np.ndarray:
    """Raw-value prediction of one tree dict: x[f] <= threshold goes left."""
    feat = np.asarray(t["feature"])
    thr = np.asarray([np.nan if v is None else v for v in t["threshold"]], dtype=np.float64)
    left, right, value = np.asarray(t["left"]), np.asarray(t["right"]), np.asarray(t["value"])
    node = np.zeros(x.shape[0], dtype=np.int64)
    while True:
        f = feat[node]
        inner = np.nonzero(f >= 0)[0]
        if inner.size == 0:
            return value[node]
        go = x[inner, f[inner]] <= thr[node[inner]]
        node[inner] = np.where(go, left[node[inner]], right[node[inner]])


def predict_model(model: dict, x: np.ndarray) -> np.ndarray:
    """Prediction of a fitted tree model (boosted: base + sum; forest: mean)."""
    if model["kind"] == "forest":
        if not model["trees"]:
            return np.zeros(x.shape[0])
        return np.mean([predict_tree(t, x) for t in model["trees"]], axis=0)
    out = np.full(x.shape[0], model["base"], dtype=np.float64)
    for t in model["trees"]:
        out += predict_tree(t, x)
    return out
