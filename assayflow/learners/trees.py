"""Histogram tree growth shared by the boosted and forest learners.

Training data are *units*: one row per distinct feature vector (a ligand for
the baseline stage, a sequence for the mutation stage) with sufficient
statistics of the rows it stands for. With squared loss a unit needs only its
gradient sum ``g``, hessian ``h`` (rows, or bootstrap draws) and row count
``c``, so every split gain and leaf value equals the one computed row by row.

Features are binned once (at most ``max_bins`` per feature, thresholds from
training units); a split sends ``bin <= b`` left. Histograms of (g, h, c) per
node, feature and bin come from a *histogram source*: ``ArrayHistograms``
bincounts numpy arrays inside one task when the unit table is small enough,
and ``learners.spark_trees`` aggregates them with Spark when it is not.
The split choice below is the same for both.

Three growth rules:

- ``depthwise``: every node of a level is split on its best gain, to a depth.
- ``leafwise``: the leaf with the best gain is split next, to a leaf budget.
- ``symmetric``: one (feature, bin) per level for all nodes of that level,
  chosen by the sum of the nodes' gains.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

#: Binned values that are counted together when a histogram is built in memory.
CELLS_AT_ONCE = 1 << 22


@dataclass
class GrowthParams:
    growth: str = "depthwise"
    max_depth: int | None = 6
    max_leaves: int | None = None
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    min_leaf_rows: float = 1.0
    min_split_rows: float = 2.0
    min_gain: float = 1e-12


@dataclass
class Tree:
    """Arrays over nodes; node 0 is the root; leaves have feature -1."""

    feature: list = field(default_factory=lambda: [-1])
    bin: list = field(default_factory=lambda: [-1])
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [0.0])
    cover: list = field(default_factory=lambda: [0.0])
    depth: list = field(default_factory=lambda: [0])

    def add_children(self, node: int, feature: int, b: int, cover_l: float, cover_r: float) -> tuple[int, int]:
        li, ri = len(self.feature), len(self.feature) + 1
        for cov in (cover_l, cover_r):
            self.feature.append(-1)
            self.bin.append(-1)
            self.left.append(-1)
            self.right.append(-1)
            self.value.append(0.0)
            self.cover.append(cov)
            self.depth.append(self.depth[node] + 1)
        self.feature[node], self.bin[node] = feature, b
        self.left[node], self.right[node] = li, ri
        return li, ri

    def n_leaves(self) -> int:
        return sum(1 for f in self.feature if f < 0)

    def leaf_of(self, xb: np.ndarray) -> np.ndarray:
        """Leaf index of every binned row."""
        node = np.zeros(xb.shape[0], dtype=np.int64)
        feat, bins = np.asarray(self.feature), np.asarray(self.bin)
        left, right = np.asarray(self.left), np.asarray(self.right)
        for _ in range(max(self.depth) + 1):
            f = feat[node]
            inner = f >= 0
            if not inner.any():
                break
            idx = np.nonzero(inner)[0]
            go_left = xb[idx, f[idx]] <= bins[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
        return node

    def predict_binned(self, xb: np.ndarray) -> np.ndarray:
        return np.asarray(self.value)[self.leaf_of(xb)]


class ArrayHistograms:
    """Histogram source over in-memory binned units (one task).

    A source keeps each unit's current node: ``reset`` starts a tree with new
    (g, h, c), ``split`` moves a node's units to its children and
    ``histograms`` returns (G, H, C) arrays of shape (features, bins) per node.
    """

    def __init__(self, xb: np.ndarray, n_bins: int):
        self.xb = xb
        self.n_bins = n_bins
        self.n_features = xb.shape[1]
        self.members = {0: np.arange(xb.shape[0])}

    def reset(self, g, h, c) -> None:
        self.g, self.h, self.c = g, h, c
        self.members = {0: np.arange(self.xb.shape[0])}

    def split(self, node: int, f: int, b: int, li: int, ri: int) -> None:
        idx = self.members.pop(node)
        go_left = self.xb[idx, f] <= b
        self.members[li], self.members[ri] = idx[go_left], idx[~go_left]

    @property
    def node_of(self) -> np.ndarray:
        out = np.zeros(self.xb.shape[0], dtype=np.int64)
        for n, idx in self.members.items():
            out[idx] = n
        return out

    def histograms(self, nodes: list[int]) -> dict:
        """Histograms per node, built in chunks of nodes so memory stays bounded."""
        F, B = self.n_features, self.n_bins
        chunk = max(1, (1 << 22) // (F * B))
        parts = [self._histograms(nodes[start:start + chunk], F, B) for start in range(0, len(nodes), chunk)]
        return tuple(np.concatenate([p[i] for p in parts]) for i in range(3))

    def _histograms(self, nodes: list[int], F: int, B: int) -> dict:
        parts = [self.members.get(n, np.empty(0, dtype=np.int64)) for n in nodes]
        rows = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
        slot = np.repeat(np.arange(len(nodes)), [len(p) for p in parts])
        hist = [np.zeros((len(nodes), F, B)) for _ in range(3)]
        # Few features at a time where units are many, so that memory does not grow with units x features.
        width = max(1, CELLS_AT_ONCE // max(1, rows.size))
        for first in range(0, F if rows.size else 0, width):
            xb = self.xb[rows, first:first + width]
            n = xb.shape[1]
            flat = ((slot[:, None] * n + np.arange(n)[None, :]) * B + xb).ravel()
            for out, w in zip(hist, (self.g, self.h, self.c)):
                out[:, first:first + n] = np.bincount(flat, weights=np.repeat(w[rows], n), minlength=len(nodes) * n * B).reshape(len(nodes), n, B)
        return hist


def _score(G, H, lam):
    return np.where(H + lam > 0, G * G / np.maximum(H + lam, 1e-300), 0.0)


def split_gains(G, H, C, p: GrowthParams) -> np.ndarray:
    """Gain of every (node, feature, bin) threshold; -inf where not allowed.
    G, H, C have shape (nodes, features, bins)."""
    GL, HL, CL = np.cumsum(G, axis=2), np.cumsum(H, axis=2), np.cumsum(C, axis=2)
    Gt, Ht, Ct = GL[:, :, -1:], HL[:, :, -1:], CL[:, :, -1:]
    GR, HR, CR = Gt - GL, Ht - HL, Ct - CL
    gain = _score(GL, HL, p.reg_lambda) + _score(GR, HR, p.reg_lambda) - _score(Gt, Ht, p.reg_lambda)
    ok = (HL >= p.min_child_weight) & (HR >= p.min_child_weight) & (CL >= p.min_leaf_rows) & (CR >= p.min_leaf_rows)
    ok[:, :, -1] = False
    ok &= Ct >= p.min_split_rows
    return np.where(ok, gain, -np.inf)


def best_splits(G, H, C, p: GrowthParams) -> list:
    """Per node: (gain, feature, bin, cover_left, cover_right) of its best
    threshold (first in feature, bin order on ties), or None."""
    gains = split_gains(G, H, C, p)
    K, F, B = gains.shape
    flat = gains.reshape(K, F * B)
    k = np.argmax(flat, axis=1)
    best = flat[np.arange(K), k]
    f, b = np.divmod(k, B)
    HL = np.cumsum(H, axis=2)[np.arange(K), f, b]
    Ht = H[np.arange(K), f].sum(axis=1)
    out = []
    for i in range(K):
        if np.isfinite(best[i]) and best[i] > p.min_gain:
            out.append((float(best[i]), int(f[i]), int(b[i]), float(HL[i]), float(Ht[i] - HL[i])))
        else:
            out.append(None)
    return out


def leaf_value(G: float, H: float, lam: float) -> float:
    return 0.0 if H + lam <= 0 else -G / (H + lam)


def grow_tree(source, g, h, c, p: GrowthParams) -> Tree:
    """Grow one tree from a histogram source. Leaf values are Newton steps
    -G / (H + lambda), not yet shrunk by a learning rate."""
    tree = Tree()
    source.reset(g, h, c)
    totals = {}

    def record(hist, nodes):
        G, H, _ = hist
        g0, h0 = G[:, 0, :].sum(axis=1), H[:, 0, :].sum(axis=1)
        for k, n in enumerate(nodes):
            totals[n] = (float(g0[k]), float(h0[k]))
            tree.cover[n] = totals[n][1]

    def split(n, f, b, cl, cr):
        li, ri = tree.add_children(n, f, b, cl, cr)
        source.split(n, f, b, li, ri)
        return li, ri

    if p.growth == "leafwise":
        hist = source.histograms([0])
        record(hist, [0])
        heap = []
        cand = best_splits(*hist, p)[0]
        if cand:
            heapq.heappush(heap, (-cand[0], 0, cand))
        budget = p.max_leaves or float("inf")
        while heap and tree.n_leaves() < budget:
            _, node, (_, f, b, cl, cr) = heapq.heappop(heap)
            if p.max_depth is not None and tree.depth[node] >= p.max_depth:
                continue
            children = split(node, f, b, cl, cr)
            hist = source.histograms(list(children))
            record(hist, children)
            for child, cand in zip(children, best_splits(*hist, p)):
                if cand:
                    heapq.heappush(heap, (-cand[0], child, cand))
    else:
        frontier = [0]
        max_depth = p.max_depth if p.max_depth is not None else float("inf")
        depth = 0
        while frontier:
            hist = source.histograms(frontier)
            record(hist, frontier)
            if depth >= max_depth:
                break
            nxt = []
            if p.growth == "symmetric":
                gains = split_gains(*hist, p)
                total = np.where(np.isfinite(gains), gains, 0.0).sum(axis=0)
                k = int(np.argmax(total))
                f, b = divmod(k, total.shape[1])
                if total[f, b] <= p.min_gain:
                    break
                H = hist[1]
                cl = H[:, f, : b + 1].sum(axis=1)
                ct = H[:, f, :].sum(axis=1)
                for i, n in enumerate(frontier):
                    nxt += split(n, f, b, float(cl[i]), float(ct[i] - cl[i]))
            else:
                for n, cand in zip(frontier, best_splits(*hist, p)):
                    if cand is not None:
                        nxt += split(n, *cand[1:])
            frontier = nxt
            depth += 1
    for n, f in enumerate(tree.feature):
        if f < 0:
            G, H = totals.get(n, (0.0, 0.0))
            tree.value[n] = leaf_value(G, H, p.reg_lambda)
    return tree


# ---------------------------------------------------------------- binning


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Upper edges of at most max_bins bins: all distinct values when few, else quantiles."""
    v = values[np.isfinite(values)]
    if v.size == 0:
        return np.array([], dtype=np.float64)
    distinct = np.unique(v)
    if distinct.size <= max_bins:
        return distinct[:-1]
    qs = np.quantile(v, np.linspace(0, 1, max_bins + 1)[1:-1], method="lower")
    return np.unique(qs)


def apply_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin index per value: number of edges strictly below it (x <= edge goes left)."""
    out = np.empty(x.shape, dtype=np.int32)
    for j, e in enumerate(edges):
        out[:, j] = np.searchsorted(e, x[:, j], side="left")
    return out


def to_raw_thresholds(tree: Tree, edges: list[np.ndarray]) -> list[float]:
    """Raw threshold of each split: x <= edges[f][b] goes left."""
    return [float(edges[f][b]) if f >= 0 else float("nan") for f, b in zip(tree.feature, tree.bin)]
