"""Tree scoring and explanations against brute force; training and the linear booster."""
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sealframe.operators import explain
from sealframe.operators.linear import fit_linear
from sealframe.operators.scoring import leaves_column, margin_column, model_from_rows


def node(t, n, feat, split=None, yes=None, no=None, miss=None, gain=None, cover=1.0):
    ref = (lambda x: None if x is None else f"{t}-{x}")
    return {"Tree": t, "Node": n, "Feature": feat, "Split": split, "Yes": ref(yes), "No": ref(no),
            "Missing": ref(miss), "Gain": gain, "Cover": cover}


# tree 0: f0 < 2 ? (f1 < 0.5 ? 0.1 : -0.2) : 0.3, missing f0 goes no; tree 1: indicator on f2
ROWS = [
    node(0, 0, "f0", 2.0, 1, 2, 2, 5.0, 10), node(0, 1, "f1", 0.5, 3, 4, 3, 2.0, 6),
    node(0, 2, "Leaf", gain=0.3, cover=4), node(0, 3, "Leaf", gain=0.1, cover=2), node(0, 4, "Leaf", gain=-0.2, cover=4),
    node(1, 0, "f2", None, 1, 2, None, 1.0, 10), node(1, 1, "Leaf", gain=-0.05, cover=3),
    node(1, 2, "Leaf", gain=0.07, cover=7),
]


def brute_margin(x):
    f0, f1, f2 = x.get(0), x.get(1), x.get(2)
    if f0 is None or not (np.float32(f0) < np.float32(2.0)):
        a = 0.3
    else:
        a = 0.1 if (f1 is None or np.float32(f1) < np.float32(0.5)) else -0.2
    b = 0.07 if f2 is not None else -0.05
    return a + b


SAMPLES = [{0: 1.0, 1: 0.2}, {0: 2.0, 1: 0.1}, {1: 0.4, 2: 1.0}, {0: 1.999999, 1: 0.5, 2: 0.0}, {}, {0: -5.0, 2: 3.0}]


def matrix(spark, samples, labels=None):
    labels = labels or [0.0] * len(samples)
    rows = [("o", "f", i + 1, float(y), {int(k): float(v) for k, v in s.items()})
            for i, (s, y) in enumerate(zip(samples, labels))]
    return spark.createDataFrame(rows, "owner string, file_name string, row_no bigint, label float, features map<int,float>")


def test_margin_matches_brute_force_with_missing_and_threshold_ties(spark):
    model = model_from_rows(ROWS, 3)
    df = matrix(spark, SAMPLES)
    got = [r.m for r in df.orderBy("row_no").select(margin_column(model, F.col("features")).alias("m")).collect()]
    assert got == pytest.approx([brute_margin(s) for s in SAMPLES], abs=1e-6)
    leaves = [r.l for r in df.orderBy("row_no").select(leaves_column(model, F.col("features")).alias("l")).collect()]
    assert leaves[1] == [2, 1]  # f0 equal to the threshold goes no; f2 absent goes yes


def _expected(tree, x, known):
    """E[tree(x) | features in known], unknown features averaged by cover."""
    def walk(n):
        nd = tree[n]
        if nd["Feature"] == "Leaf":
            return nd["Gain"]
        f = int(nd["Feature"][1:])
        y, no = int(nd["Yes"].split("-")[1]), int(nd["No"].split("-")[1])
        if f in known:
            v = x.get(f)
            if nd["Split"] is None:
                nxt = no if v is not None else y
            elif v is None:
                nxt = int(nd["Missing"].split("-")[1])
            else:
                nxt = y if np.float32(v) < np.float32(nd["Split"]) else no
            return walk(nxt)
        cy, cn = tree[y]["Cover"], tree[no]["Cover"]
        return (cy * walk(y) + cn * walk(no)) / (cy + cn)
    return walk(0)


def brute_shap(x, width=3):
    trees = {}
    for r in ROWS:
        trees.setdefault(r["Tree"], {})[r["Node"]] = r
    phi = np.zeros(width + 1)
    for tree in trees.values():
        def v(s, tree=tree):
            return _expected(tree, x, set(s))
        for i in range(width):
            others = [j for j in range(width) if j != i]
            for k in range(len(others) + 1):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(width - k - 1) / math.factorial(width)
                    phi[i] += w * (v(s + (i,)) - v(s))
        phi[width] += v(())
    return phi


def test_shap_matches_brute_force_shapley_and_sums_to_margin(spark):
    model = model_from_rows(ROWS, 3)
    df = matrix(spark, SAMPLES).select("owner", "file_name", "row_no", "features")
    got = df.mapInArrow(explain.contribs_fn(model.trees, [1.0, 1.0], 3, "shap"), explain_schema()).orderBy("row_no").collect()
    for r, s in zip(got, SAMPLES):
        assert list(r.contribs) == pytest.approx(list(brute_shap(s)), abs=1e-5)
        assert sum(r.contribs) == pytest.approx(brute_margin(s), abs=1e-5)


def test_interactions_rows_sum_to_shap(spark):
    model = model_from_rows(ROWS, 3)
    df = matrix(spark, SAMPLES).select("owner", "file_name", "row_no", "features")
    inter = df.mapInArrow(explain.interactions_fn(model.trees, [1.0, 1.0], 3),
                          "owner string, file_name string, row_no bigint, i int, j int, value float")
    sums = {(r.row_no, r.i): r.s for r in inter.groupBy("row_no", "i").agg(F.sum("value").alias("s")).collect()}
    for n, s in enumerate(SAMPLES, start=1):
        want = brute_shap(s)
        for i in range(4):
            assert sums.get((n, i), 0.0) == pytest.approx(want[i], abs=1e-5)


def explain_schema():
    return "owner string, file_name string, row_no bigint, contribs array<float>"


def _toy(n=400, seed=3):
    rnd = random.Random(seed)
    samples, labels = [], []
    for _ in range(n):
        x = {f: float(rnd.randint(0, 3)) for f in range(4) if rnd.random() < 0.8}
        p = 0.8 if x.get(1, 0) >= 2 else (0.6 if 2 not in x else 0.2)
        samples.append(x)
        labels.append(1.0 if rnd.random() < p else 0.0)
    return samples, labels


def brute_stump(samples, labels, lam=1.0):
    """Best root split over all features and thresholds, missing values tried on both sides."""
    g = np.array([0.5 - y for y in labels])
    h = np.full(len(labels), 0.25)
    G, H = g.sum(), h.sum()
    best = (-1.0, None, None)
    for f in range(4):
        vals = sorted({s[f] for s in samples if f in s})
        for t in vals[1:]:
            left = np.array([f in s and s[f] < t for s in samples])
            miss = np.array([f not in s for s in samples])
            for miss_left in (True, False):
                lm = left | (miss & miss_left)
                gl, hl = g[lm].sum(), h[lm].sum()
                gain = gl * gl / (hl + lam) + (G - gl) ** 2 / (H - hl + lam) - G * G / (H + lam)
                if gain > best[0] + 1e-9:
                    best = (gain, f, t)
    return best


def dense_coordinate_descent(samples, labels, width, rounds=5, eta=0.5):
    """Plain NumPy reference: per round, bias then each weight, gradients updated after every step."""
    X = np.zeros((len(samples), width))
    for i, s in enumerate(samples):
        for k, v in s.items():
            X[i, k] = v
    y = np.array(labels)
    w, b = np.zeros(width), 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(X @ w + b)))
        g, h = p - y, p * (1 - p)
        db = -eta * g.sum() / h.sum()
        b += db
        g = g + h * db
        for j in range(width):
            hj = (h * X[:, j] ** 2).sum()
            if hj < 1e-5:
                continue
            dw = -eta * (g * X[:, j]).sum() / hj
            w[j] += dw
            g = g + h * X[:, j] * dw
    return w, b


def test_linear_booster_matches_dense_reference(spark):
    samples, labels = _toy()
    weights, bias, loss = fit_linear(matrix(spark, samples, labels), rounds=5)
    w, b = dense_coordinate_descent(samples, labels, 4)
    assert bias == pytest.approx(b, abs=1e-9)
    assert [weights[f] for f in range(4)] == pytest.approx(list(w), abs=1e-9)
    assert loss < math.log(2)


def test_node_parser_skips_linear_dumps_and_reads_indicator_splits(spark):
    from sealframe.operators.trees import parse_nodes
    dumps = spark.createDataFrame(
        [(1, 0, False, "0:[f3<0.5] yes=1,no=2,missing=1\n\t1:leaf=0.1\n\t2:leaf=-0.2\n"),
         (1, 1, True, "0:[a<b] yes=1,no=2,gain=3,cover=4\n\t1:leaf=1,cover=2\n\t2:leaf=2,cover=2\n"),
         (2, 0, False, "bias:\n0.5\nweight:\n0.1\n0.2\n")],
        "model_id bigint, tree int, with_stats boolean, dump string")
    rows = {(r.model_id, r.Tree, r.Node): r for r in parse_nodes(dumps).collect()}
    assert set(rows) == {(1, 0, 0), (1, 0, 1), (1, 0, 2), (1, 1, 0), (1, 1, 1), (1, 1, 2)}
    assert (rows[(1, 0, 0)].Feature, rows[(1, 0, 0)].Split, rows[(1, 0, 0)].Missing) == ("f3", 0.5, "0-1")
    assert (rows[(1, 1, 0)].Feature, rows[(1, 1, 0)].Split, rows[(1, 1, 0)].Gain) == ("a<b", None, 3.0)


def test_unmapped_feature_names_route_as_missing():
    rows = [node(0, 0, "ghost", 1.0, 1, 2, 2), node(0, 1, "Leaf", gain=1.0), node(0, 2, "Leaf", gain=2.0)]
    with pytest.raises(ValueError):
        model_from_rows(rows, 2, ["a", "b"])
    model = model_from_rows(rows, 2, ["a", "b"], unmapped_from=2)
    assert model.trees[0][0].feature == 2


def test_large_models_score_in_arrow_batches_with_the_same_values(spark, monkeypatch):
    from sealframe.operators import scoring
    model = model_from_rows(ROWS, 3)
    df = matrix(spark, SAMPLES).select("row_no", "features")
    small = {r.row_no: (r.m, r.p) for r in scoring.with_margin(scoring.with_margin(df, model, "m"), model, "p", True)
             .collect()}
    monkeypatch.setattr(scoring, "MAX_CASE_NODES", 0)
    large = {r.row_no: (r.m, r.p) for r in scoring.with_margin(scoring.with_margin(df, model, "m"), model, "p", True)
             .collect()}
    assert small == large


def test_large_models_report_the_same_leaves(spark, monkeypatch):
    from sealframe.operators import scoring
    model = model_from_rows(ROWS, 3)
    df = matrix(spark, SAMPLES).select("row_no", "features")
    leaves = lambda: {r.row_no: r.leaves for r in scoring.with_leaves(df, model).collect()}
    small = leaves()
    monkeypatch.setattr(scoring, "MAX_CASE_NODES", 0)
    assert leaves() == small


def test_feature_maps_are_checked(spark):
    from sealframe.plans.models import assemble_features
    df = spark.createDataFrame([(1, 2.0, None)], "y int, a double, b double")
    made = lambda *names: spark.createDataFrame([(n, name, "q") for n, name in enumerate(names)],
                                                "feat_index int, name string, ftype string")
    good = assemble_features(df, ["a", "b"], F.col("y"), made("x", "z"))
    assert good.schema["features"].metadata["feature_names"] == ["x", "z"]
    assert good.collect()[0].features == {0: 2.0}
    for names in (("x", "x"), ("x", "z[0]"), ("x",), ("x", "y", "z")):
        with pytest.raises(ValueError):
            assemble_features(df, ["a", "b"], F.col("y"), made(*names))
