"""Per-row explanations of a tree model's margin, inside ``mapInArrow``.

For one tree, let v(S) be the expected leaf value when only the features in S
are known: known features route each row, unknown ones average both children
weighted by node cover.  Exact SHAP values are the Shapley values of v over the
features the tree uses (features it does not use get 0); SHAP interaction
values use the Shapley interaction index, with the diagonal making each matrix
row sum to that feature's SHAP value.  The bias is v of the empty set, summed
over trees, so all values of a row sum to its margin.  Each leaf is a game of
its own between the features on its path, and the coalitions of one size are
summed as one coefficient of a polynomial, so the work grows with the square of
the path's length and trees may split on any number of features.

The approximate method credits each split on a row's path with the change in
cover-weighted node mean, and the bias with each root's mean.
"""

from __future__ import annotations

from math import factorial
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sealframe.operators.scoring import TreeArrays, dense_batch, map_column_arrays

TABLE_FEATURES = 10


def _leaf_paths(t: TreeArrays, X: np.ndarray) -> Iterator[tuple[float, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Per leaf: its value, the features on its path, their shares of cover, and who follows them.

    A feature's share is what its splits on the path keep of the cover when it is unknown.  Rows that
    follow the same features of a path have the same contributions, so each such pattern comes once,
    with the pattern of every row.
    """
    takes = {}
    stack = [(t.root, {}, {})]
    while stack:
        i, shares, follows = stack.pop()
        if t.leaf[i]:
            feats = sorted(shares)
            held = np.array([follows[f] for f in feats], bool).reshape(len(feats), X.shape[0])
            if len(feats) <= TABLE_FEATURES:  # few enough patterns to have a place each, so nothing is sorted
                code = np.zeros(X.shape[0], np.int16)
                for bit, own in enumerate(held):
                    code |= own.astype(np.int16) << np.int16(bit)
                there = np.bincount(code, minlength=1 << len(feats)) > 0
                patterns = np.flatnonzero(there) >> np.arange(len(feats))[:, None] & 1
                yield t.value[i], feats, np.array([shares[f] for f in feats]), patterns.astype(float), (np.cumsum(there) - 1)[code]
                continue
            packed = np.ascontiguousarray(np.packbits(held, axis=0).T)
            keys = packed.view(f"V{packed.shape[1]}").ravel() if feats else np.zeros(X.shape[0], "i1")
            _, first, pattern = np.unique(keys, return_index=True, return_inverse=True)
            yield t.value[i], feats, np.array([shares[f] for f in feats]), held[:, first].astype(float), pattern
            continue
        if i not in takes:
            takes[i] = t.step(X, np.full(X.shape[0], i)) == t.yes[i]
        total = t.cover[t.yes[i]] + t.cover[t.no[i]]
        f = int(t.feat[i])
        for child, went in ((t.yes[i], takes[i]), (t.no[i], ~takes[i])):
            share = t.cover[child] / total if total > 0 else 0.5
            stack.append((child, {**shares, f: shares.get(f, 1.0) * share}, {**follows, f: follows.get(f, True) & went}))


def _coalitions(shares: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Row k: summed over coalitions of k path features, how much of the leaf's value they let through."""
    out = np.zeros((len(shares) + 1, held.shape[1]))
    out[0] = 1.0
    for share, own in zip(shares, held):
        out[1:] = out[1:] * share + out[:-1] * own
        out[0] *= share
    return out


def _without(sums: np.ndarray, share: float, own: np.ndarray) -> np.ndarray:
    """``sums`` as if one feature were not on the path (dividing its factor out)."""
    out = np.zeros((len(sums) - 1, sums.shape[1]))
    above = np.zeros(sums.shape[1])
    for k in range(len(out) - 1, -1, -1):  # stable, because a share is at most one
        above = out[k] = sums[k + 1] - share * above
    return np.where(own > 0, out, sums[:-1] / share if share > 0 else 0.0)


def shap_tree(t: TreeArrays, X: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's SHAP values (columns 0..n-1) and bias (last column) to ``phi``."""
    for value, feats, shares, held, pattern in _leaf_paths(t, X):
        phi[:, -1] += value * shares.prod()
        m = len(feats)
        sums = _coalitions(shares, held)
        weights = np.array([factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)])
        for share, own, f in zip(shares, held, feats):
            phi[:, f] += (value * (own - share) * (weights @ _without(sums, share, own)))[pattern]


def interactions_tree(t: TreeArrays, X: np.ndarray, weight: float, inter: dict[tuple[int, int], np.ndarray]) -> None:
    """Add one tree's SHAP interaction values to ``inter``, by pair of features (-1 twice for the bias).

    Only pairs that share a path have an entry, so memory grows with the tree and not with the width.
    """
    n = X.shape[0]

    def add(a: int, b: int, values: np.ndarray | float) -> None:
        inter[a, b] = inter.get((a, b), np.zeros(n)) + weight * values

    for value, feats, shares, held, pattern in _leaf_paths(t, X):
        add(-1, -1, value * shares.prod())
        m = len(feats)
        sums = _coalitions(shares, held)
        single = np.array([factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)])
        double = np.array([factorial(k) * factorial(m - k - 2) / (2 * factorial(m - 1)) for k in range(m - 1)])
        own_part = np.zeros((m, held.shape[1]))
        for i in range(m):
            rest = _without(sums, shares[i], held[i])
            own_part[i] += value * (held[i] - shares[i]) * (single @ rest)
            for j in range(i + 1, m):
                both = value * (held[i] - shares[i]) * (held[j] - shares[j]) * (double @ _without(rest, shares[j], held[j]))
                own_part[i] -= both
                own_part[j] -= both
                add(feats[i], feats[j], both[pattern])
                add(feats[j], feats[i], both[pattern])
        for f, part in zip(feats, own_part):
            add(f, f, part[pattern])


def approx_tree(t: TreeArrays, X: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's path-based contributions and root mean to ``phi``."""
    n = X.shape[0]
    node = np.full(n, t.root)
    phi[:, -1] += t.mean[t.root]
    rows = np.arange(n)
    for _ in range(t.depth):
        nxt = t.step(X, node)
        moved = ~t.leaf[node]
        phi[rows[moved], t.feat[node][moved]] += t.mean[nxt][moved] - t.mean[node][moved]
        node = nxt


def _batches(batches: Iterator[pa.RecordBatch], width: int):
    for b in batches:
        keys, values, offsets = map_column_arrays(b.column("features"))
        yield b, dense_batch(keys, values, offsets, width)


def contribs_fn(trees: list, weights: list[float], num_feature: int, method: str):
    """mapInArrow function adding ``contribs`` (array<float>, bias last) to id columns."""

    def run(batches):
        arrays = [TreeArrays(t) for t in trees]
        for b, X in _batches(batches, num_feature):
            phi = np.zeros((X.shape[0], num_feature + 1), order="F")
            for t, w in zip(arrays, weights):
                part = np.zeros_like(phi)
                (approx_tree if method == "approx" else shap_tree)(t, X, part)
                for column in (*t.features, num_feature):  # a tree touches few of the columns
                    phi[:, column] += w * part[:, column]
            flat = pa.array(phi.astype(np.float32).ravel())
            offs = pa.array(np.arange(0, phi.size + 1, num_feature + 1, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [b.column("owner"), b.column("file_name"), b.column("row_no"), pa.ListArray.from_arrays(offs, flat)],
                ["owner", "file_name", "row_no", "contribs"])

    return run


def interactions_fn(trees: list, weights: list[float], num_feature: int):
    """mapInArrow function emitting sparse (ids..., i, j, value) interaction rows."""

    def run(batches):
        arrays = [TreeArrays(t) for t in trees]
        for b, X in _batches(batches, num_feature):
            inter: dict[tuple[int, int], np.ndarray] = {}
            for t, w in zip(arrays, weights):
                interactions_tree(t, X, w, inter)
            for (i, j), values in inter.items():
                values = values.astype(np.float32)
                r = pa.array(np.flatnonzero(values))
                i, j = (num_feature if x < 0 else x for x in (i, j))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(r) for c in ("owner", "file_name", "row_no")),
                     pa.array(np.full(len(r), i, np.int32)), pa.array(np.full(len(r), j, np.int32)), pa.array(values).take(r)],
                    ["owner", "file_name", "row_no", "i", "j", "value"])

    return run
