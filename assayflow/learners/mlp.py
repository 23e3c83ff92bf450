"""A one-hidden-layer neural regressor trained with Adam and a patience rule.

Defaults: 100 rectified hidden units, learning rate 0.001, L2 penalty 0.0001,
batches of 200 rows, at most 300 epochs. Each epoch shuffles the fitting rows
with a seeded generator, takes Adam steps on the half squared error plus the L2
term, then measures train and validation RMSE. An epoch improves only when the
validation RMSE is below the best so far minus ``min_delta``; after
``patience`` epochs without improvement training stops and the best epoch's
weights are restored. ``shards`` is how many tasks share the rows when Spark trains.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np


@dataclass
class MLPParams:
    hidden: int = 100
    learning_rate: float = 0.001
    alpha: float = 0.0001
    batch_size: int = 200
    max_epochs: int = 300
    patience: int = 30
    min_delta: float = 1e-6
    seed: int = 42
    shards: int = 4


def _init(n_in: int, n_hidden: int, rng) -> list[np.ndarray]:
    out = []
    for fan_in, fan_out in ((n_in, n_hidden), (n_hidden, 1)):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        out.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        out.append(rng.uniform(-bound, bound, size=fan_out))
    return out


def forward(weights: list, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = weights
    return (np.maximum(x @ w1 + b1, 0.0) @ w2 + b2).ravel()


def _grads(weights, x, y, alpha):
    w1, b1, w2, b2 = weights
    n = x.shape[0]
    z = x @ w1 + b1
    a = np.maximum(z, 0.0)
    err = (a @ w2 + b2).ravel() - y
    d_out = err[:, None] / n
    gw2 = a.T @ d_out + alpha * w2 / n
    gb2 = d_out.sum(axis=0)
    d_hidden = (d_out @ w2.T) * (z > 0)
    gw1 = x.T @ d_hidden + alpha * w1 / n
    gb1 = d_hidden.sum(axis=0)
    return [gw1, gb1, gw2, gb2]


def _rmse(weights, x, y) -> float:
    if x.shape[0] == 0:
        return float("nan")
    return float(np.sqrt(np.mean((forward(weights, x) - y) ** 2)))


def fit_mlp(x_fit, y_fit, x_val, y_val, params: MLPParams) -> dict:
    if x_val.shape[0] == 0:
        raise ValueError("validation set is empty: too few rows for the neural learner's split")
    rng = np.random.default_rng(params.seed)
    weights = _init(x_fit.shape[1], params.hidden, rng)
    m = [np.zeros_like(w) for w in weights]
    v = [np.zeros_like(w) for w in weights]
    b1, b2, eps = 0.9, 0.999, 1e-8
    step = 0
    best, best_epoch, best_weights, since = np.inf, -1, [w.copy() for w in weights], 0
    curve = []
    for epoch in range(1, params.max_epochs + 1):
        order = rng.permutation(x_fit.shape[0])
        for start in range(0, order.size, params.batch_size):
            idx = order[start:start + params.batch_size]
            grads = _grads(weights, x_fit[idx], y_fit[idx], params.alpha)
            step += 1
            for i, g in enumerate(grads):
                m[i] = b1 * m[i] + (1 - b1) * g
                v[i] = b2 * v[i] + (1 - b2) * g * g
                mh = m[i] / (1 - b1 ** step)
                vh = v[i] / (1 - b2 ** step)
                weights[i] = weights[i] - params.learning_rate * mh / (np.sqrt(vh) + eps)
        tr, va = _rmse(weights, x_fit, y_fit), _rmse(weights, x_val, y_val)
        curve.append((epoch, tr, va))
        if va < best - params.min_delta:
            best, best_epoch, since = va, epoch, 0
            best_weights = [w.copy() for w in weights]
        else:
            since += 1
            if since >= params.patience:
                break
    return {
        "kind": "mlp",
        "params": asdict(params),
        "weights": [w.tolist() for w in best_weights],
        "curve": curve,
        "best_epoch": best_epoch,
        "best_val_rmse": float(best),
        "last_val_rmse": float(curve[-1][2]),
        "epochs_run": len(curve),
    }


def predict_mlp(model: dict, x: np.ndarray) -> np.ndarray:
    weights = [np.asarray(w, dtype=np.float64) for w in model["weights"]]
    return forward(weights, x)


def local_epoch(weights, m, v, step, x, y, params: MLPParams, seed: int):
    """One epoch of Adam over local rows from the given state; returns the new
    state and the number of steps taken."""
    rng = np.random.default_rng(seed)
    weights = [w.copy() for w in weights]
    m = [a.copy() for a in m]
    v = [a.copy() for a in v]
    b1, b2, eps = 0.9, 0.999, 1e-8
    order = rng.permutation(x.shape[0])
    taken = 0
    for start in range(0, order.size, params.batch_size):
        idx = order[start:start + params.batch_size]
        grads = _grads(weights, x[idx], y[idx], params.alpha)
        taken += 1
        t = step + taken
        for i, g in enumerate(grads):
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            weights[i] = weights[i] - params.learning_rate * (m[i] / (1 - b1 ** t)) / (np.sqrt(v[i] / (1 - b2 ** t)) + eps)
    return weights, m, v, taken


def initial_state(n_in: int, params: MLPParams):
    rng = np.random.default_rng(params.seed)
    weights = _init(n_in, params.hidden, rng)
    return weights, [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
