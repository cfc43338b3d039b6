"""Line numbering, sealed line files and LibSVM parsing."""
import pytest

from sealframe.functions.keyring import Keyring
from sealframe.operators.numbering import number_lines, running_totals
from sealframe.sources.libsvm import libsvm_matrix, libsvm_rows, parse_libsvm
from sealframe.sources.sealed_lines import open_lines, seal_lines
from sealframe.workspace import new_run_dir


def test_number_lines_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for f in range(4):
        for i in range(1, 300):
            rows.append((f"f{f}", i, rnd.choice(["x", " ", "", "y z", "\t"]), "o"))
    rows += rows[:25]  # repeated copies
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, owner string")
    got = {(r.file_name, r.line_no): (r.idx, r.total) for r in number_lines(df).collect()}
    want = {}
    for f in range(4):
        keep = sorted({(n, t) for (fn, n, t, _) in rows if fn == f"f{f}" and t.strip(" \t") != ""})
        for k, (n, _) in enumerate(keep, start=1):
            want[(f"f{f}", n)] = (k, len(keep))
    assert got == want


def test_running_totals_small_chunks_equal_one_chunk(spark):
    df = spark.range(1, 5000).selectExpr("'g' as g", "id", "id % 7 as v")
    a = {r.id: r.s for r in running_totals(df, ["g"], "id", sums={"s": df.v}, chunk=64).collect()}
    acc, want = 0, {}
    for i in range(1, 5000):
        acc += i % 7
        want[i] = acc
    assert a == want


def test_sealed_lines_round_trip_and_wrong_key(spark):
    rows = [("f", i, f"line {i}, with ; semicolon", "o") for i in range(1, 120)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, owner string")
    ring = Keyring.generated(spark, ["o"])
    path = new_run_dir(spark, "lines")
    seal_lines(number_lines(df, keep=["line", "owner"]), ring, path)
    back = sorted((r.idx, r.line) for r in open_lines(spark, ring, path).collect())
    assert back == [(i, f"line {i}, with ; semicolon") for i in range(1, 120)]
    with pytest.raises(Exception):
        open_lines(spark, Keyring.generated(spark, ["o"]), path).collect()


def test_libsvm_rejects_bad_tokens_and_keeps_last_repeat(spark):
    lines = ["1 0:1 5:2.5", "0\t3:1 ", "1 2:nan", "x 1:1", "1 -1:1", "1.0 4:1 4:2", "1 7:", "   ", "0"]
    df = spark.createDataFrame([("o", "f", i + 1, t) for i, t in enumerate(lines)],
                               "owner string, file_name string, line_no bigint, line string")
    got = {r.row_no: (r.ok, r.label, r.features) for r in libsvm_rows(df).collect()}
    assert got[1] == (True, 1.0, {0: 1.0, 5: 2.5})
    assert got[2] == (True, 0.0, {3: 1.0})
    assert [got[k][0] for k in (3, 4, 5, 7)] == [False] * 4
    assert got[6] == (True, 1.0, {4: 2.0})
    assert got[8] == (True, 0.0, {})
    assert len(got) == 8  # the blank line is not numbered


def test_libsvm_lines_are_parsed_once(spark, capsys):
    df = spark.createDataFrame([("o", "f", 1, "1 2:3 4:5"), ("o", "f", 2, "0 4:1 2:2 4:3"), ("o", "f", 3, "0 4294967296:1")],
                               "owner string, file_name string, line_no bigint, line string")
    matrix = libsvm_matrix(df)
    matrix.explain()
    assert capsys.readouterr().out.count("split(") == 1  # a filter on accepted lines must not parse them again
    assert {r.row_no: (r.label, r.features) for r in matrix.collect()} == {1: (1.0, {2: 3.0, 4: 5.0}), 2: (0.0, {2: 2.0, 4: 3.0})}


def test_libsvm_numbers_are_converted_many_at_a_time(spark, capsys):
    texts = ["1 3:.5 1:2e1 3:+7\r", "0 007:1.", "1 2:1e99", "-1 2:1e-99", "0 2147483648:1", None, "1 99999999999999999999:1"]
    df = spark.createDataFrame([(n, texts[n % len(texts)]) for n in range(2500)], "n int, line string").coalesce(1)
    parsed = parse_libsvm(df)
    parsed.explain()
    assert "lambda" not in capsys.readouterr().out  # no step that is taken number by number
    want = [(True, 1.0, [(1, 20.0), (3, 7.0)]), (True, 0.0, [(7, 1.0)]), (False, None, None), (True, -1.0, [(2, 0.0)]),
            *[(False, None, None)] * 3]
    got = {r.n: (r.ok, r.label, r.features and list(r.features.items())) for r in parsed.collect()}
    assert got == {n: want[n % len(texts)] for n in range(2500)}
