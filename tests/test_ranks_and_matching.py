"""Exact ranks against numpy, and pairing of aromatic atoms against trying every pairing."""

import itertools
import random

import numpy as np
import pytest

from assayflow.functions.smiles import describe, perfect_matching
from assayflow.operators import ranks


@pytest.fixture(scope="module")
def drawn():
    rng = np.random.default_rng(7)
    return {"few": rng.integers(0, 5, 800) / 4, "many": rng.normal(size=3001), "one": np.array([2.5])}


@pytest.fixture(scope="module")
def weighted(spark, drawn):
    rows = [(k, float(v), int(n)) for k, values in drawn.items() for v, n in zip(*np.unique(values, return_counts=True))]
    return spark.createDataFrame(rows, "k string, value double, w long").repartition(5)


def test_medians_equal_numpy(weighted, drawn):
    got = {r["k"]: r["median"] for r in ranks.medians(weighted, "k").collect()}
    assert got == {k: pytest.approx(np.median(v), abs=1e-15) for k, v in drawn.items()}
    assert ranks.medians(weighted.where("k = 'none'"), "k").count() == 0


def test_bins_hold_equal_shares(weighted, drawn):
    edges = {k: sorted(r["value"] for r in ranks.bin_edges(weighted, "k", 20).where(f"k = '{k}'").collect()) for k in drawn}
    assert edges["few"] == sorted(set(drawn["few"]))[:-1] and edges["one"] == []
    counts = np.bincount(np.searchsorted(edges["many"], drawn["many"]))
    assert len(counts) == 20 and counts.max() - counts.min() <= 1


def test_matching_equals_trying_every_pairing():
    def possible(free, edges):
        if not free:
            return True
        first, *rest = free
        return any((first, w) in edges and possible([v for v in rest if v != w], edges) for w in rest)

    rng = random.Random(3)
    for _ in range(400):
        n = rng.randint(1, 9)
        edges = {(a, b) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.3}
        near = {v: [w for w in range(n) if (v, w) in edges or (w, v) in edges] for v in range(n)}
        mate = perfect_matching(near)
        assert (mate is not None) == possible(list(range(n)), edges)
        assert mate is None or all(mate[mate[v]] == v and mate[v] in near[v] for v in near)


@pytest.mark.parametrize("text, valid", [
    ("c", False), ("CCO.", False), ("C%01CC1", True), ("C0CC0", True), ("c1ccccc1", True), ("c1cccc1", False),
    ("c1cc2cccccc2c1", True), ("c1ccc2[nH]ccc2c1", True), ("CC.O", True),
])
def test_grammar_and_aromatic_edges(text, valid):
    assert describe(text)["valid"] is valid


def test_long_chain_of_aromatic_rings():
    assert describe("-".join(["c1ccccc1"] * 400))["valid"]
