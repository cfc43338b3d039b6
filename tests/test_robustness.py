"""Long records, missing keys, nothing readable on disk, and models that come back from their files."""
import glob

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sealframe.functions.keyring import Keyring
from sealframe.operators import explain
from sealframe.operators.importance import LinearModelError
from sealframe.operators.numbering import number_lines
from sealframe.operators.scoring import Node, TreeArrays, with_margin
from sealframe.plans import models, transfer
from sealframe.sources.sealed_lines import open_lines, seal_lines
from sealframe.sources.sealed_table import open_sealed_table, sealed_step, sealed_text_step, write_sealed


def test_rows_without_owner_or_key_are_refused(spark, tmp_out):
    ring = Keyring.generated(spark, ["a"])
    rows = spark.createDataFrame([("a", 1), (None, 2)], "who string, n int")
    with pytest.raises(Exception, match="no owner"):
        write_sealed(rows, ring, f"{tmp_out}/t", owner_col="who")
    lines = spark.createDataFrame([("f", 1, "x", "a"), ("g", 1, "y", "b")], "file_name string, line_no bigint, line string, owner string")
    with pytest.raises(Exception, match="no usable key"):
        seal_lines(number_lines(lines, keep=["line", "owner"]), ring, f"{tmp_out}/l")


def test_steps_are_not_readable_on_disk(spark, monkeypatch, tmp_out):
    monkeypatch.setattr("sealframe.sources.sealed_table.new_run_dir", lambda *_: f"{tmp_out}/steps")
    secret = "made-up secret " * 50
    df = spark.createDataFrame([(n, secret, [n, None], None) for n in range(500)], "`a.b` int, text string, xs array<int>, nothing date")
    assert sealed_step(df).orderBy("`a.b`").collect() == df.collect()
    files = glob.glob(f"{tmp_out}/steps/*.parquet")
    assert files and not any(b"made-up secret" in open(f, "rb").read() for f in files)
    stored = spark.read.parquet(f"{tmp_out}/steps")
    assert stored.where(F.expr("position(binary('made-up') IN ct) > 0 OR hex(ct) LIKE '%6D6164652D7570%'")).count() == 0


def test_text_steps_are_not_readable_on_disk(spark, monkeypatch, tmp_out):
    monkeypatch.setattr("sealframe.sources.sealed_table.new_run_dir", lambda *_: f"{tmp_out}/steps")
    df = spark.createDataFrame([(n, None if n == 3 else f"made-up secret {n}") for n in range(50)], "n int, text string")
    assert sealed_text_step(df, "text").orderBy("n").collect() == df.collect()
    stored = spark.read.parquet(f"{tmp_out}/steps")
    assert dict(stored.dtypes)["text"] == "binary"
    assert stored.where("hex(text) LIKE '%6D6164652D7570%'").count() == 0


def _matrix(spark, rows=600):
    pick = np.random.default_rng(3)
    x = pick.integers(0, 6, (rows, 5)).astype(float)
    y = (x[:, 0] + x[:, 1] * x[:, 2] / 5 + pick.normal(size=rows) > 5).astype(float)
    data = [(float(b), {i: float(v) for i, v in enumerate(a) if v}) for a, b in zip(x, y)]
    return spark.createDataFrame(data, "label float, features map<int,float>")


def test_contributions_of_a_tree_with_forty_features():
    tree = {0: Node(0, None, None, value=1.5, cover=1.0)}
    for depth in range(40):  # a chain: each split adds a leaf and another split
        top = {n + 2: Node(n + 2, v.feature, v.split, *(None if c is None else c + 2 for c in (v.yes, v.no, v.missing)),
                           value=v.value, cover=v.cover) for n, v in tree.items()}
        tree = {0: Node(0, depth, 0.5, 1, 2, 1, cover=depth + 2.0), 1: Node(1, None, None, value=depth / 7, cover=1.0)} | top
    arrays = TreeArrays(tree)
    X = np.random.default_rng(1).random((50, 40)).astype("f4") + 0.4
    phi, inter = np.zeros((50, 41)), {}
    explain.shap_tree(arrays, X, phi)
    explain.interactions_tree(arrays, X, 1.0, inter)
    assert np.allclose(phi.sum(1), arrays.value[arrays.route(X)])
    for f in range(40):
        assert np.allclose(sum(v for (i, _), v in inter.items() if i == f), phi[:, f], atol=1e-9)


def test_linear_models_are_refused(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    linear = [r[0] for r in spark.read.parquet(f"{sf}/models.parquet").where("booster = 'gblinear'").select("model_id").collect()]
    with pytest.raises(LinearModelError):
        models.importance_weight(spark, sf, linear[:1])


def test_a_second_upload_replaces_the_first(spark, tmp_out):
    specs = spark.createDataFrame([("t", "a", "sql", "n:integer", "d/t"), ("train_a", "a", "xgb", None, "d/x"), ("u", "b", "sql", "n:integer", "d/u")],
                                  "dataset string, owner string, enc_format string, schema_line string, dst_path string")
    owners = Keyring.session_owners(spark, ["a"])
    ring = Keyring(owners).renamed({"t": "a", "train_a": "a"})
    for last in (5, 6):
        csv = spark.createDataFrame([("t.csv", 1, "n", "t"), ("t.csv", 2, str(last), "t"), ("t.csv", 3, "x", "t")], "file_name string, line_no bigint, line string, dataset string")
        svm = spark.createDataFrame([("x.txt", 1, f"1 2:{last}", "a"), ("x.txt", 2, " ", "a")], "file_name string, line_no bigint, line string, owner string")
        report = transfer.upload(spark, specs, owners, csv, svm, tmp_out).collect()
        assert {(r.dataset, r.status, r.rows, r.rejected) for r in report} == {("t", "ok", 1, 1), ("train_a", "ok", 1, 0), ("u", "no_key", None, None)}
        assert [r.n for r in open_sealed_table(spark, ring, f"{tmp_out}/d/t").collect()] == [last]
        assert [r.line for r in open_lines(spark, ring, f"{tmp_out}/d/x").collect()] == [f"1 2:{last}"]
