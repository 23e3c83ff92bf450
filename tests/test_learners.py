"""Tree, forest and neural learners on small numpy problems, and TreeSHAP."""

import itertools
import tracemalloc

import numpy as np
import pytest

from assayflow.learners.boosting import PRESETS, BoostParams, fit_boosted, predict_model
from assayflow.learners.forest import ForestParams, fit_forest
from assayflow.learners.mlp import MLPParams, fit_mlp, predict_mlp
from assayflow.learners.trees import ArrayHistograms, GrowthParams, apply_bins, bin_edges, grow_tree


def problem(n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] ** 2 + rng.normal(scale=0.1, size=n)
    return x, y


def stats_for(y, valid):
    z = np.zeros_like(y)
    return dict(
        n_fit=np.where(valid, 0.0, 1.0), s_fit=np.where(valid, 0.0, y), ss_fit=np.where(valid, 0.0, y * y),
        n_val=np.where(valid, 1.0, 0.0), s_val=np.where(valid, y, z), ss_val=np.where(valid, y * y, z),
    )


@pytest.mark.parametrize("growth", ["depthwise", "leafwise", "symmetric"])
def test_boosting_beats_the_mean_on_held_out_rows(growth):
    x, y = problem()
    valid = np.arange(len(y)) % 7 == 0
    model = fit_boosted(x, stats_for(y, valid), PRESETS[growth])
    pred = predict_model(model, x)
    rmse = np.sqrt(np.mean((pred[valid] - y[valid]) ** 2))
    assert rmse < 0.5 * y[valid].std()
    assert model["best_round"] + 1 == len(model["trees"])
    assert model["rounds_run"] - model["best_round"] - 1 <= PRESETS[growth].patience


def test_growth_limits_hold():
    x, y = problem()
    valid = np.zeros(len(y), dtype=bool)
    leaf = fit_boosted(x, stats_for(y, valid), BoostParams("leafwise", 5, 0.1, None, 31, 0.0, 1e-3, 20.0, 100))
    for t in leaf["trees"]:
        assert sum(1 for f in t["feature"] if f < 0) <= 31
    sym = fit_boosted(x, stats_for(y, valid), BoostParams("symmetric", 5, 0.1, 4, None, 3.0, 0.0, 0.0, 100))
    for t in sym["trees"]:
        # one (feature, threshold) per level: nodes of equal depth share the split
        depth = {0: 0}
        for n, (l, r) in enumerate(zip(t["left"], t["right"])):
            if l >= 0:
                depth[l] = depth[r] = depth[n] + 1
        levels = {}
        for n, f in enumerate(t["feature"]):
            if f >= 0:
                levels.setdefault(depth[n], set()).add((f, t["threshold"][n]))
        assert all(len(v) == 1 for v in levels.values())
        assert max(depth.values()) <= 4


def test_unit_compression_is_exact():
    """Units standing for several rows grow the same tree as the rows themselves."""
    rng = np.random.default_rng(3)
    xu = rng.integers(0, 5, size=(40, 3)).astype(float)
    counts = rng.integers(1, 6, size=40)
    rows_x = np.repeat(xu, counts, axis=0)
    rows_y = rng.normal(size=rows_x.shape[0])
    owner = np.repeat(np.arange(40), counts)
    s = np.bincount(owner, weights=rows_y)
    p = GrowthParams(growth="depthwise", max_depth=3, reg_lambda=1.0)
    edges = [bin_edges(xu[:, j], 255) for j in range(3)]
    tu = grow_tree(ArrayHistograms(apply_bins(xu, edges), 6), -s, counts.astype(float), counts.astype(float), p)
    tr = grow_tree(ArrayHistograms(apply_bins(rows_x, edges), 6), -rows_y, np.ones_like(rows_y), np.ones_like(rows_y), p)
    assert tu.feature == tr.feature and tu.bin == tr.bin
    assert np.allclose(tu.value, tr.value)


def test_forest_fits_and_respects_leaf_size():
    x, y = problem(400)
    rng = np.random.default_rng(5)
    w = rng.poisson(1.0, size=(len(y), 20)).astype(float)
    model = fit_forest(x, w, w * y[:, None], (w > 0).astype(float), ForestParams(n_trees=20))
    pred = predict_model(model, x)
    assert np.sqrt(np.mean((pred - y) ** 2)) < 0.5 * y.std()
    assert len(model["trees"]) == 20


def test_mlp_keeps_best_epoch_and_needs_validation_rows():
    x, y = problem(500)
    fit = np.arange(len(y)) < 425
    model = fit_mlp(x[fit], y[fit], x[~fit], y[~fit], MLPParams(max_epochs=60, patience=10))
    pred = predict_mlp(model, x[~fit])
    assert np.isclose(np.sqrt(np.mean((pred - y[~fit]) ** 2)), model["best_val_rmse"])
    assert model["best_val_rmse"] < y[~fit].std()
    with pytest.raises(ValueError):
        fit_mlp(x, y, x[:0], y[:0], MLPParams(max_epochs=2))


def _conditional(tree, x, known):
    def rec(j):
        if tree["feature"][j] < 0:
            return tree["value"][j]
        f = tree["feature"][j]
        if f in known:
            return rec(tree["left"][j] if x[f] <= tree["threshold"][j] else tree["right"][j])
        lc, rc = tree["cover"][tree["left"][j]], tree["cover"][tree["right"][j]]
        return (lc * rec(tree["left"][j]) + rc * rec(tree["right"][j])) / tree["cover"][j]

    return rec(0)


def test_histograms_of_many_units_take_bounded_memory():
    bins = np.random.default_rng(0).integers(0, 16, (1_000_000, 12)).astype(np.int32)
    ones = np.ones(len(bins))
    source = ArrayHistograms(bins, 16)
    source.reset(ones, ones, ones)
    tracemalloc.start()
    counts = source.histograms([0])[2][0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all((counts[j] == np.bincount(bins[:, j], minlength=16)).all() for j in range(12))
    # An index and a weight for every value would take 192 MB.
    assert peak < 150e6
