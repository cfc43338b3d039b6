"""Scoring rows of a sparse matrix with a boosted tree model.

Routing: a split ``[f<t>]`` sends a present value ``< t`` (compared in float32)
to ``yes``, any other present value to ``no`` and an absent feature to
``missing``; an indicator split ``[f]`` sends a present feature to ``no`` and
an absent one to ``yes``.

A model is a small driver-side object compiled from its node table (its size
is the model's).  Scoring in SQL turns each
tree into one nested ``CASE`` over ``features[f]``, which stays inside
whole-stage code generation; explanations use ``TreeArrays`` with NumPy over
Arrow batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.operators.feature_names import check_data

# above this many nodes the CASE expressions grow too large for code generation
MAX_CASE_NODES = 20_000
ROUTED_ROWS = 1 << 14  # rows whose split outcomes are held at a time


@dataclass
class Node:
    nid: int
    feature: int | None          # None for a leaf
    split: float | None          # None for an indicator split
    yes: int | None = None
    no: int | None = None
    missing: int | None = None
    value: float = 0.0           # leaf value
    cover: float | None = None
    gain: float | None = None
    name: str | None = None


@dataclass
class TreeModel:
    trees: list[dict[int, Node]]
    num_feature: int
    feature_names: list[str] = field(default_factory=list)
    weights: list[float] | None = None
    base: float = 0.0            # margin before any tree

    def tree_weight(self, t: int) -> float:
        return 1.0 if self.weights is None else self.weights[t]

    def limited(self, k: int) -> "TreeModel":
        if k <= 0 or k >= len(self.trees):
            return self
        return TreeModel(self.trees[:k], self.num_feature, self.feature_names,
                         None if self.weights is None else self.weights[:k], self.base)


_FNAME = re.compile(r"^f([0-9]+)$")


def feature_index(name: str, names: dict[str, int] | None) -> int:
    if names and name in names:
        return names[name]
    m = _FNAME.match(name)
    if not m:
        raise ValueError(f"feature {name!r} is neither f<index> nor a mapped name")
    return int(m.group(1))


def model_from_rows(rows, num_feature: int, feature_names: list[str] | None = None,
                    unmapped_from: int | None = None) -> TreeModel:
    """Build a model from node-table rows (Tree, Node, Feature, Split, Yes, No, Missing, Gain, Cover).

    A feature name that is neither mapped nor ``f<index>`` is an error, unless
    ``unmapped_from`` is given: such names then get their own indices from it on.
    """
    names = {n: i for i, n in enumerate(feature_names) if n is not None} if feature_names else None
    if unmapped_from is not None:
        names = dict(names or {})
        for r in rows:
            f = r["Feature"]
            if f != "Leaf" and f not in names and not _FNAME.match(f):
                names[f] = unmapped_from + len([k for k in names if names[k] >= unmapped_from])
    trees: dict[int, dict[int, Node]] = {}

    def ref(x):
        return None if x is None else int(str(x).rsplit("-", 1)[1])

    for r in rows:
        t = trees.setdefault(int(r["Tree"]), {})
        nid = int(r["Node"])
        if r["Feature"] == "Leaf":
            t[nid] = Node(nid, None, None, value=float(r["Gain"]), cover=r["Cover"])
        else:
            t[nid] = Node(nid, feature_index(r["Feature"], names), r["Split"], ref(r["Yes"]), ref(r["No"]),
                          ref(r["Missing"]), cover=r["Cover"], gain=r["Gain"], name=r["Feature"])
    ordered = [trees[k] for k in sorted(trees)]
    return TreeModel(ordered, num_feature, list(feature_names or []))


# ---------------------------------------------------------------- SQL scoring

def _value(features: Column, f: int) -> Column:
    return F.try_element_at(features, F.lit(f))


def _tree_case(tree: dict[int, Node], features: Column, leaf_of) -> Column:
    """One nested CASE per tree; a missing branch that is the yes or no child is not built twice."""
    def build(nid: int) -> Column:
        n = tree[nid]
        if n.feature is None:
            return leaf_of(n)
        v = _value(features, n.feature)
        yes, no = build(n.yes), build(n.no)
        if n.split is None:
            return F.when(v.isNull(), yes).otherwise(no)
        below = v < F.lit(float(np.float32(n.split))).cast("float")
        if n.missing is None or n.missing == n.no:
            return F.when(below, yes).otherwise(no)  # a NULL comparison falls to no
        if n.missing == n.yes:
            return F.when(v.isNull() | below, yes).otherwise(no)
        return F.when(v.isNull(), build(n.missing)).when(below, yes).otherwise(no)
    return build(min(tree))


def check_case_size(model: TreeModel) -> None:
    total = sum(len(t) for t in model.trees)
    if total > MAX_CASE_NODES:
        raise ValueError(f"model has {total} nodes; score it with with_margin, which uses Arrow batches")


def margin_column(model: TreeModel, features: Column) -> Column:
    """Sum of reached leaf values (dart weights applied), as float."""
    check_case_size(model)
    parts = [_tree_case(t, features, lambda n, w=model.tree_weight(i): F.lit(n.value * w))
             for i, t in enumerate(model.trees)]
    total = F.lit(float(model.base))
    for p in parts:
        total = total + p
    return total.cast("float")


def leaves_column(model: TreeModel, features: Column) -> Column:
    """Array of the reached leaf's node id per tree."""
    check_case_size(model)
    return F.array(*[_tree_case(t, features, lambda n: F.lit(n.nid)) for t in model.trees])


def sigmoid(margin: Column) -> Column:
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin.cast("double")))).cast("float")


# ---------------------------------------------------------------- NumPy scoring

class TreeArrays:
    """One tree as dense NumPy arrays, with cover-weighted node means."""

    def __init__(self, tree: dict[int, Node]):
        ids = sorted(tree)
        pos = {nid: i for i, nid in enumerate(ids)}
        n = len(ids)
        self.ids = np.array(ids, dtype=np.int64)
        self.leaf = np.zeros(n, dtype=bool)
        self.feat = np.zeros(n, dtype=np.int64)
        self.thr = np.full(n, np.inf, dtype=np.float32)
        self.indicator = np.zeros(n, dtype=bool)
        self.yes = np.arange(n)
        self.no = np.arange(n)
        self.miss = np.arange(n)
        self.value = np.zeros(n)
        self.cover = np.zeros(n)
        for nid, nd in tree.items():
            i = pos[nid]
            self.cover[i] = nd.cover if nd.cover is not None else 0.0
            if nd.feature is None:
                self.leaf[i] = True
                self.value[i] = nd.value
                continue
            self.feat[i] = nd.feature
            self.yes[i], self.no[i] = pos[nd.yes], pos[nd.no]
            if nd.split is None:
                self.indicator[i] = True
                self.miss[i] = pos[nd.yes]
            else:
                self.thr[i] = np.float32(nd.split)
                self.miss[i] = pos[nd.missing] if nd.missing is not None else pos[nd.no]
        self.root = pos[min(tree)]
        self.depth = self._depth(self.root)
        self.mean = np.zeros(n)
        self._means(self.root)
        self.features = sorted({int(self.feat[i]) for i in range(n) if not self.leaf[i]})

    def _depth(self, i):
        if self.leaf[i]:
            return 0
        return 1 + max(self._depth(self.yes[i]), self._depth(self.no[i]))

    def _means(self, i):
        if self.leaf[i]:
            self.mean[i] = self.value[i]
            return self.value[i], self.cover[i]
        vy, cy = self._means(self.yes[i])
        vn, cn = self._means(self.no[i])
        c = cy + cn
        self.mean[i] = (vy * cy + vn * cn) / c if c > 0 else 0.5 * (vy + vn)
        if self.cover[i] == 0:
            self.cover[i] = c
        return self.mean[i], c

    def step(self, X: np.ndarray, node: np.ndarray) -> np.ndarray:
        v = X[np.arange(len(node)), self.feat[node]]
        missing = np.isnan(v)
        present_yes = np.where(self.indicator[node], False, v < self.thr[node])
        nxt = np.where(missing, self.miss[node], np.where(present_yes, self.yes[node], self.no[node]))
        return np.where(self.leaf[node], node, nxt)

    def route(self, X: np.ndarray) -> np.ndarray:
        node = np.full(X.shape[0], self.root)
        for _ in range(self.depth):
            node = self.step(X, node)
        return node


def dense_batch(keys: np.ndarray, values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Sparse rows (flattened map entries) to a float32 matrix with NaN for absent features."""
    n = len(offsets) - 1
    X = np.full((n, width), np.nan, dtype=np.float32)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    ok = keys < width
    X[rows[ok], keys[ok]] = values[ok]
    return X


def map_column_arrays(col):
    """Arrow map column -> (keys, values, offsets) as NumPy; null maps count as empty."""
    import pyarrow as pa
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    offsets = np.asarray(col.offsets)
    base, end = int(offsets[0]), int(offsets[-1])
    keys = np.asarray(col.keys.fill_null(0)).astype(np.int64)[base:end] if len(col.keys) else np.zeros(0, np.int64)
    values = (np.asarray(col.items.cast(pa.float32()).fill_null(np.nan), dtype=np.float32)[base:end]
              if len(col.items) else np.zeros(0, np.float32))
    return keys, values, offsets - base


def margins(arrays: list[TreeArrays], weights: list[float], X: np.ndarray, base: float = 0.0) -> np.ndarray:
    total = np.full(X.shape[0], base)
    for t, w in zip(arrays, weights):
        total += t.value[t.route(X)] * w
    return total


class SplitTests:
    """Outcomes of splits for a batch of rows, one bit per row, each found once however many trees ask for it."""

    def __init__(self, used: np.ndarray, keys: np.ndarray, values: np.ndarray, offsets: np.ndarray):
        """``used`` has the features that may be asked for, in rising order; memory does not grow with others."""
        self.rows, self.used, self.found = len(offsets) - 1, used, {}
        at = np.minimum(np.searchsorted(used, keys), len(used) - 1)
        there = used[at] == keys
        self.values = np.full((len(used), self.rows), np.nan, dtype=np.float32)
        self.values[at[there], np.repeat(np.arange(self.rows), np.diff(offsets))[there]] = values[there]

    def yes(self, test: tuple[int, float, bool, bool]) -> np.ndarray:
        """Rows whose value of a feature is below a threshold (never if ``indicator``), or absent if those go to yes too."""
        if test not in self.found:
            feature, threshold, indicator, absent_yes = test
            if feature < 0:
                went = np.full(self.rows, absent_yes)
            else:
                own = self.values[np.searchsorted(self.used, feature)]
                went = np.isnan(own) if indicator else ~(own >= np.float32(threshold)) if absent_yes else own < np.float32(threshold)
            self.found[test] = np.packbits(went)
        return self.found[test]


class TreeRoutes:
    """One tree as steps over whole batches of rows, a bit per row; gives what ``TreeArrays.route`` leads to, much faster."""

    def __init__(self, t: TreeArrays, width: int):
        """Features from ``width`` on are never present."""
        self.steps, self.leaves = [], []
        stack = [(int(t.root), -1)]  # nodes, and where the mask of the rows that reach them is
        masks = 0
        while stack:
            i, mask = stack.pop()
            if t.leaf[i]:
                self.leaves.append((mask, t.value[i]))
                continue
            feature = int(t.feat[i]) if t.feat[i] < width else -1
            if t.miss[i] not in (t.yes[i], t.no[i]):  # rows without the feature have a branch of their own
                self.steps.append((mask, (feature, np.inf, True, True)))
                stack.append((int(t.miss[i]), masks))
                mask, masks = masks + 1, masks + 2
            test = feature, float(t.thr[i]), bool(t.indicator[i]), bool(t.miss[i] == t.yes[i])
            self.steps.append((mask, test))
            stack += [(int(t.no[i]), masks + 1), (int(t.yes[i]), masks)]
            masks += 2
        self.features = {test[0] for _, test in self.steps if test[0] >= 0}
        self.bits = max(len(self.leaves) - 1, 0).bit_length()
        self.leaf_values = np.array([value for _, value in self.leaves])
        self.kind = np.min_scalar_type(max(len(self.leaves) - 1, 0))

    def values(self, tests: SplitTests) -> np.ndarray:
        """The value of the leaf that each row reaches."""
        masks: list[np.ndarray] = []
        for mask, test in self.steps:
            yes = tests.yes(test)
            masks += [yes, ~yes] if mask < 0 else [masks[mask] & yes, masks[mask] & ~yes]
        leaf = np.zeros(tests.rows, self.kind)
        for bit in range(self.bits):  # the number of each row's leaf, bit by bit
            own = [masks[mask] for n, (mask, _) in enumerate(self.leaves) if n >> bit & 1]
            leaf |= np.unpackbits(np.bitwise_or.reduce(own), count=tests.rows).astype(self.kind, copy=False) << self.kind.type(bit)
        return self.leaf_values[leaf]


def _margin_fn(model: TreeModel, out: str, probability: bool, features: str):
    width = max([model.num_feature] + [n.feature + 1 for t in model.trees for n in t.values() if n.feature is not None])

    def run(batches):
        import pyarrow as pa
        arrays = [TreeArrays(t) for t in model.trees]
        weights = [model.tree_weight(i) for i in range(len(model.trees))]
        for b in batches:
            keys, values, offsets = map_column_arrays(b.column(features))
            m = margins(arrays, weights, dense_batch(keys, values, offsets, width), model.base).astype(np.float32)
            v = (1.0 / (1.0 + np.exp(-m.astype(np.float64)))).astype(np.float32) if probability else m
            yield pa.RecordBatch.from_arrays(list(b.columns) + [pa.array(v)], names=list(b.schema.names) + [out])

    return run


def _leaves_fn(model: TreeModel, out: str, features: str):
    width = max([model.num_feature] + [n.feature + 1 for t in model.trees for n in t.values() if n.feature is not None])

    def run(batches):
        import pyarrow as pa
        arrays, ids = [TreeArrays(t) for t in model.trees], [np.array(sorted(t), np.int32) for t in model.trees]
        for b in batches:
            X = dense_batch(*map_column_arrays(b.column(features)), width)
            leaves = np.stack([i[t.route(X)] for t, i in zip(arrays, ids)], 1)
            offsets = np.arange(b.num_rows + 1, dtype=np.int32) * len(arrays)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaves.ravel()))],
                                             names=[*b.schema.names, out])

    return run


def with_leaves(df: DataFrame, model: TreeModel, out: str = "leaves", features: str = "features") -> DataFrame:
    """Add the node id of the leaf reached in each tree as an array column, for models of any size."""
    check_data(df, model.feature_names, features)
    if sum(len(t) for t in model.trees) <= MAX_CASE_NODES:
        return df.withColumn(out, leaves_column(model, F.col(features)))
    from pyspark.sql import types as T
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(_leaves_fn(model, out, features), schema)


def with_margin(df: DataFrame, model: TreeModel, out: str = "margin", probability: bool = False,
                features: str = "features") -> DataFrame:
    """Add the model's margin (or probability) as a float column ``out``.

    Models up to ``MAX_CASE_NODES`` nodes become SQL ``CASE`` expressions that
    stay in generated code; larger ones are scored over Arrow batches with the
    same routing and the same summation order, so both give the same values.
    Data with other feature names than the model's are refused.
    """
    check_data(df, model.feature_names, features)
    if sum(len(t) for t in model.trees) <= MAX_CASE_NODES:
        m = margin_column(model, F.col(features))
        return df.withColumn(out, sigmoid(m) if probability else m)
    from pyspark.sql import types as T
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.FloatType())])
    return df.mapInArrow(_margin_fn(model, out, probability, features), schema)
