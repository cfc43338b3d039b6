"""Sealed blocks outside tables: audits, SequenceFiles, and copies of models compared on the executors."""
import numpy as np
import pytest
from sealframe.operators import explain
from sealframe.operators.linear import fit_linear
from sealframe.operators.scoring import Node, SplitTests, TreeArrays, TreeRoutes, dense_batch
from test_models import  _toy, matrix


def test_linear_booster_takes_features_in_blocks_and_indices_of_any_size(spark, monkeypatch):
    from sealframe.operators import linear
    samples, labels = _toy()
    whole, _, loss = fit_linear(matrix(spark, samples, labels), rounds=3)
    far = matrix(spark, [{f * 500_000_000: v for f, v in s.items()} for s in samples], labels)
    assert list(fit_linear(far, rounds=3)[0].values()) == pytest.approx(list(whole.values()))
    monkeypatch.setattr(linear, "BLOCK", 3)
    assert fit_linear(far, rounds=3)[2] == pytest.approx(loss, rel=0.01)


def test_routing_by_bits_reaches_the_same_leaves():
    pick = np.random.default_rng(3)

    def grown(depth):
        tree, todo = {}, [(0, 0)]
        while todo:
            nid, at = todo.pop()
            if at == depth or at and pick.random() < 0.2:
                tree[nid] = Node(nid, None, None, value=float(pick.normal()))
                continue
            yes, no = 2 * nid + 1, 2 * nid + 2
            split = None if pick.random() < 0.2 else float(np.float32(pick.integers(0, 5)))
            tree[nid] = Node(nid, int(pick.integers(0, 9)), split, yes, no, int(pick.choice([yes, no])))
            todo += [(yes, at + 1), (no, at + 1)]
        return TreeArrays(tree)

    own = Node(0, 1, 2.0, 1, 2, 3), *(Node(n, None, None, value=float(n)) for n in (1, 2, 3))  # missing has its own branch
    sizes = pick.integers(0, 6, 1003)
    keys = np.concatenate([np.sort(pick.choice(12, n, replace=False)) for n in sizes]).astype(np.int64)
    values, offsets = pick.integers(0, 5, len(keys)).astype(np.float32), np.concatenate([[0], np.cumsum(sizes)])
    width = 7  # features 7 and 8 are never present for the model
    X = np.hstack([dense_batch(keys, values, offsets, width), np.full((len(sizes), 5), np.nan, np.float32)])
    trees = [grown(depth) for depth in (0, 1, 3, 5, 9)] + [TreeArrays({n.nid: n for n in own})]
    routes = [TreeRoutes(t, width) for t in trees]
    tests = SplitTests(np.unique([f for r in routes for f in r.features]), keys, values, offsets)
    for t, r in zip(trees, routes):
        assert (r.values(tests) == t.value[t.route(X)]).all()


def test_contributions_do_not_depend_on_how_patterns_are_found(monkeypatch):
    nodes = [Node(0, 0, 1.0, 1, 2, 1, cover=9.0), Node(1, 1, 2.0, 3, 4, 4, cover=5.0), Node(2, None, None, value=0.5, cover=4.0),
             Node(3, None, None, value=-1.0, cover=2.0), Node(4, None, None, value=2.0, cover=3.0)]
    tree, X = TreeArrays({n.nid: n for n in nodes}), np.random.default_rng(1).integers(0, 4, (50, 2)).astype(np.float32)
    X[::7, 0] = X[::5, 1] = np.nan
    found = []
    for most in (explain.TABLE_FEATURES, -1):
        monkeypatch.setattr(explain, "TABLE_FEATURES", most)
        found.append(np.zeros((50, 3)))
        explain.shap_tree(tree, X, found[-1])
    assert found[0] == pytest.approx(found[1]) and found[0].sum(1) == pytest.approx(tree.value[tree.route(X)])
