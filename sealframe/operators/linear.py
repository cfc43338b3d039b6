"""Linear base learner boosted by cyclic coordinate descent.

Each round starts from the current margins: every task computes the logistic
gradients ``g`` and hessians ``h`` of its rows and sums, per feature pair, the
second-order statistics ``Σ g x_j``, ``Σ h x_j`` and ``Σ h x_j x_k`` (absent
features count as 0).  These sums are merged by ``groupBy().sum()`` and are the
only data that reach the driver, however many rows there are.  Features are
numbered by those that occur, and taken ``BLOCK`` at a time: with more features a
round makes one such pass per block, each from the margins the last one left.

On the driver the round then walks the coordinates in order over that fixed
quadratic model: first the bias moves by ``-eta G/H``, then each feature weight
moves by ``-eta (G_j + λ w_j)/(H_j + λ)``, where ``G_j`` already includes the
effect of every earlier step of the round (``G_j += Σ_k H_jk Δw_k``).  A
coordinate whose hessian sum is below 1e-5 is left as it is.  Importance and
tree dumps are undefined for this model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.operators.scoring import map_column_arrays

SUMS_SCHEMA = "i int, j int, v double"
MIN_HESS = 1e-5
# features whose cross sums are taken in one pass: a dense (BLOCK + 1)² matrix per task
BLOCK = 2048
# rows densified at a time inside a task
ROWS_PER_CHUNK = 2048


def _sums_fn(seen: np.ndarray, w: np.ndarray, bias: float, start: int, width: int, with_loss: bool):
    """mapInArrow: per task, the sums of ``width`` features from the ``start``-th of ``seen`` on as (i, j, value) rows.

    Index ``width`` stands for the bias (a constant feature of 1); ``(-1, 0)``
    carries the summed loss and ``(-1, 1)`` the row count.
    """

    def run(batches):
        n_all = 0
        loss = 0.0
        q = np.zeros((width + 1, width + 1))
        gx = np.zeros(width + 1)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_CHUNK):
                b = whole.slice(at, ROWS_PER_CHUNK)
                n = b.num_rows
                keys, values, offsets = map_column_arrays(b.column("features"))
                rows = np.repeat(np.arange(n), np.diff(offsets))
                places = np.searchsorted(seen, keys)
                margin = np.bincount(rows, values * w[places], n) + bias
                here = (places >= start) & (places < start + width)
                X = np.zeros((n, width + 1))
                X[rows[here], places[here] - start] = values[here]
                X[:, width] = 1.0
                label = np.asarray(b.column("label").cast(pa.float32()).fill_null(0), dtype=np.float64)
                y = (label == 1.0).astype(np.float64)
                p = 1.0 / (1.0 + np.exp(-margin))
                g, h = p - y, np.maximum(p * (1 - p), 1e-16)
                gx += X.T @ g
                q += (X * h[:, None]).T @ X
                n_all += n
                if with_loss:
                    pc = np.clip(p, 1e-15, 1 - 1e-15)
                    loss += float(-(y * np.log(pc) + (1 - y) * np.log(1 - pc)).sum())
        ii, jj = np.nonzero(q)
        out_i = [width + 1] * (width + 1) + list(ii) + [-1, -1]
        out_j = list(range(width + 1)) + list(jj) + [0, 1]
        out_v = list(gx) + list(q[ii, jj]) + [loss, float(n_all)]
        yield pa.RecordBatch.from_arrays([pa.array(out_i, pa.int32()), pa.array(out_j, pa.int32()),
                                          pa.array(out_v, pa.float64())], ["i", "j", "v"])

    return run


def _round_sums(matrix: DataFrame, seen: np.ndarray, w: np.ndarray, bias: float, start: int, width: int,
                with_loss: bool = False):
    """(Σ g x, Σ h x xᵀ, logloss) over all rows for the current weights."""
    rows = (matrix.select("label", "features").mapInArrow(_sums_fn(seen, w, bias, start, width, with_loss), SUMS_SCHEMA)
            .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
    gx = np.zeros(width + 1)
    q = np.zeros((width + 1, width + 1))
    loss, n = 0.0, 0.0
    for r in rows:
        i, j, v = r["i"], r["j"], r["v"]
        if i == -1:
            loss, n = (v, n) if j == 0 else (loss, v)
        elif i == width + 1:
            gx[j] = v
        else:
            q[i, j] = v
    return gx, q, (loss / n if n else 0.0)


def coordinate_round(w: np.ndarray, bias: float, gx: np.ndarray, q: np.ndarray, eta: float,
                     reg_lambda: float, with_bias: bool = True) -> tuple[np.ndarray, float]:
    """One cyclic pass over the bias, if it takes part, then all features on the quadratic model."""
    width = len(w)
    w = w.copy()
    delta = np.zeros(width + 1)
    g_b, h_b = gx[width], q[width, width]
    if with_bias and h_b >= MIN_HESS:
        delta[width] = -eta * g_b / h_b
    for j in range(width):
        h_j = q[j, j]
        if h_j < MIN_HESS:
            continue
        g_j = gx[j] + q[j] @ delta
        step = -eta * (g_j + reg_lambda * w[j]) / (h_j + reg_lambda)
        w[j] += step
        delta[j] += step
    return w, bias + delta[width]


def fit_linear(matrix: DataFrame, rounds: int = 5, eta: float = 0.5, reg_lambda: float = 0.0):
    """Returns (weights by feature seen, bias, logloss after the last round)."""
    matrix = matrix.select("label", "features").persist()
    seen = np.array(sorted(r[0] for r in matrix.select(F.explode(F.map_keys("features"))).distinct().collect()), np.int64)
    w = np.zeros(len(seen))
    bias = 0.0
    for _ in range(rounds):
        for start in range(0, max(1, len(seen)), BLOCK):
            part = slice(start, start + BLOCK)
            gx, q, _ = _round_sums(matrix, seen, w, bias, start, len(w[part]))
            w[part], bias = coordinate_round(w[part], bias, gx, q, eta, reg_lambda, with_bias=start == 0)
    _, _, loss = _round_sums(matrix, seen, w, bias, 0, 0, with_loss=True)
    matrix.unpersist()
    return dict(zip(seen.tolist(), w.tolist())), float(bias), loss
