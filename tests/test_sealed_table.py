"""Sealed tables: round trips, keys, padding, order, and tamper detection."""
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sealframe.functions.keyring import Keyring
from sealframe.sources import sealed_table
from sealframe.sources.block_stats import compared
from sealframe.sources.sealed_table import OWNER, TamperError, open_sealed_table, rekey, write_sealed
from sealframe.workspace import checkpoint_root, local_path, new_run_dir

ROWS = [
    (1, "Ann", None, 30, 1.5, dt.date(1961, 1, 1), False),
    (2, " Bø", "x,y", None, -2.25, dt.date(2039, 12, 31), True),
    (2, "Ann", 'q"uote', 41, None, dt.date(1970, 1, 1), False),   # repeated id, other balance
    (3, "Ünï", "line\nbreak", 29, 3.4028234e38, dt.date(2000, 2, 29), False),
]
SCHEMA = "id bigint, firstname string, lastname string, age int, balance float, join_date date, is_dummy boolean"


def ring_of(spark, *names):
    return Keyring.generated(spark, list(names))


def test_round_trip_keeps_rows_types_and_order(spark):
    df = spark.createDataFrame(ROWS * 50, SCHEMA)
    ring = ring_of(spark, "a")
    path = new_run_dir(spark, "t")
    write_sealed(df, ring, path, owner="a", block_bytes=512)  # many small blocks
    back = open_sealed_table(spark, ring, path, with_position=True)
    assert back.schema.simpleString() == df.schema.simpleString()[:-1] + ",_pos:bigint>"
    got = [tuple(r)[:-1] for r in back.orderBy("_pos").collect()]
    assert got == [tuple(r) for r in df.collect()]


def test_no_plaintext_on_disk(spark):
    ring = ring_of(spark, "a")
    path = new_run_dir(spark, "t")
    write_sealed(spark.createDataFrame([("secret-marker-123",)], "s string"), ring, path, owner="a")
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .load([f"{path}/data", f"{path}/_manifest"]).select("content").collect())
    assert len(stored) > 1 and not any(b"secret-marker-123" in bytes(r[0]) for r in stored)


def test_wrong_key_fails(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = new_run_dir(spark, "t")
    write_sealed(df, ring_of(spark, "a"), path, owner="a")
    with pytest.raises(Exception):
        open_sealed_table(spark, ring_of(spark, "a"), path).collect()


def test_owner_without_key_is_refused(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(PermissionError):
        write_sealed(df, ring_of(spark, "a"), new_run_dir(spark, "t"), owner="b")


def test_padding_rows_are_withheld(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    ring = ring_of(spark, "a")
    path = new_run_dir(spark, "t")
    write_sealed(df, ring, path, owner="a", padding_col="is_dummy")
    assert open_sealed_table(spark, ring, path).count() == 3
    assert open_sealed_table(spark, ring, path, drop_padding=False).count() == 4


def test_empty_table_is_valid(spark):
    ring = ring_of(spark, "a")
    path = new_run_dir(spark, "t")
    write_sealed(spark.createDataFrame([], SCHEMA), ring, path, owner="a")
    assert open_sealed_table(spark, ring, path).count() == 0


def test_per_owner_sub_tables_open_with_each_key(spark):
    df = spark.createDataFrame([(i, f"o{i % 3}") for i in range(30)], "v int, owner string")
    ring = ring_of(spark, "o0", "o1", "o2")
    path = new_run_dir(spark, "t")
    write_sealed(df, ring, path, owner_col="owner")
    only = open_sealed_table(spark, ring, path, owners=["o1"])
    assert sorted(r.v for r in only.collect()) == [i for i in range(30) if i % 3 == 1]


def _rewrite_blocks(spark, path, fn):
    data = spark.read.parquet(f"{path}/data")
    changed = fn(data)
    tmp = f"{path}/../tamper-{uuid.uuid4().hex}"
    changed.write.partitionBy(OWNER).parquet(tmp)
    spark.read.parquet(tmp).write.mode("overwrite").partitionBy(OWNER).parquet(f"{path}/data")


@pytest.mark.parametrize("damage", ["drop", "repeat", "flip"])
def test_tampered_blocks_are_detected(spark, damage):
    df = spark.createDataFrame([(i, "x" * 50) for i in range(2000)], "v int, s string").repartition(4)
    ring = ring_of(spark, "a")
    path = new_run_dir(spark, "t")
    write_sealed(df, ring, path, owner="a", block_bytes=4096)
    first = F.col("block_id") == spark.read.parquet(f"{path}/data").agg(F.min("block_id")).collect()[0][0]
    if damage == "drop":
        _rewrite_blocks(spark, path, lambda d: d.where(~first))
    elif damage == "repeat":
        _rewrite_blocks(spark, path, lambda d: d.unionByName(d.where(first)))
    else:
        flipped = F.concat(F.substring("ct", 1, 20), F.lit(b"\x00"), F.expr("substring(ct, 22)"))
        _rewrite_blocks(spark, path, lambda d: d.withColumn("ct", F.when(first, flipped).otherwise(F.col("ct"))))
    with pytest.raises(Exception) as err:
        open_sealed_table(spark, ring, path).count()
    if damage != "flip":
        assert isinstance(err.value, TamperError)


def test_appends_count_whole_and_once(spark, monkeypatch):
    ring, path = ring_of(spark, "a", "b"), new_run_dir(spark, "t")
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(300)], "v int, s string").repartition(3)
    first = write_sealed(rows.where("v < 100"), ring, path, owner="a", mode="append", batch="one")
    assert not first["repeated"]
    second = write_sealed(rows.where("v >= 100 AND v < 200"), ring, path, owner="a", mode="append", batch="two")
    again = write_sealed(rows, ring, path, owner="a", mode="append", batch="one")
    assert again == {**first, "repeated": True}
    # a write that breaks off after some of its files are there, and one that fails in the middle of its rows
    monkeypatch.setattr(sealed_table, "_write_manifest", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write_sealed(rows, ring, path, owner="a", mode="append", batch="three")
    monkeypatch.undo()
    with pytest.raises(Exception):
        write_sealed(rows.withColumn("v", F.expr("if(v = 299, raise_error('broken off'), v)").cast("int")), ring, path, owner="a", mode="append")
    back = open_sealed_table(spark, ring, path, with_position=True, writes=[first["table_id"], second["table_id"]])
    assert sorted((r.v, r.s) for r in back.collect()) == [(i, f"n{i}") for i in range(200)]
    places = sorted((r._pos, r.v) for r in back.collect())
    assert [p for p, _ in places] == list(range(1, 201)) and all(v < 100 for _, v in places[:100])
    with pytest.raises(ValueError):
        write_sealed(rows.select("v"), ring, path, owner="a", mode="append")
    # another owner's rows join the table, and a key of one's own is enough to read one's part
    write_sealed(rows.where("v < 7"), ring, path, owner="b", mode="append")
    assert open_sealed_table(spark, ring.restrict(["b"]), path, owners=["b"]).count() == 7
    assert open_sealed_table(spark, ring, path).count() == 207
    rekey(spark, ring, path, f"{path}-copy", ["b"], owners=["a"])
    copy = open_sealed_table(spark, ring, f"{path}-copy", with_position=True)
    assert sorted((r._pos, r.v) for r in copy.collect()) == places


def test_two_writers_may_send_one_batch_at_once(spark):
    ring, path = ring_of(spark, "a"), new_run_dir(spark, "t")
    rows = spark.range(10)
    write_sealed(rows, ring, path, owner="a", mode="append")
    known = sealed_table.earlier_writes(spark, ring, path, rows.schema)
    blocks = rows.select(F.col("id").alias("c0"), F.lit("a").alias(OWNER)).mapInArrow(
        sealed_table._packer(["c0"], ["id"], 1 << 20, ()), sealed_table.BLOCK_SCHEMA)
    for _ in range(2):  # neither sees the other's manifest
        sealed_table.seal_blocks(blocks, ring, path, rows.schema, None, ["a"], "append", "twice", known)
    assert open_sealed_table(spark, ring, path).count() == 20


@pytest.mark.parametrize("part", ["data", "_manifest"])
def test_removed_write_is_noticed(spark, part):
    ring, path = ring_of(spark, "a"), new_run_dir(spark, "t")
    ids = [write_sealed(spark.range(n), ring, path, owner="a", mode="append")["table_id"] for n in (5, 6, 7)]
    kept = spark.read.parquet(f"{path}/{part}").where(F.col(sealed_table.WRITE) != ids[1])
    other = "_manifest" if part == "data" else "data"
    kept.write.partitionBy(*([sealed_table.WRITE, OWNER] if part == "data" else [])).parquet(f"{path}-cut/{part}")
    whole = spark.read.parquet(f"{path}/{other}")
    whole.write.partitionBy(*([sealed_table.WRITE, OWNER] if other == "data" else [])).parquet(f"{path}-cut/{other}")
    with pytest.raises(TamperError):
        open_sealed_table(spark, ring, f"{path}-cut")
    with pytest.raises(TamperError):
        open_sealed_table(spark, ring, path, writes=["w-never-written"])


def test_filters_leave_other_blocks_sealed(spark):
    days = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 10).cast("int"))
    rows = spark.range(0, 20_000, 1, 4).select(
        "id", (F.col("id") * 7919 % 20_000).alias("mixed"), days.alias("day"), F.format_string("k%05d", "id").alias("name"),
        F.when(F.col("id") % 5 > 0, F.col("id") / 3).alias("third"), (F.col("id") % 2 == 0).alias("even"))
    ring, path = ring_of(spark, "a"), new_run_dir(spark, "t")
    write_sealed(rows, ring, path, owner="a", block_bytes=1 << 14, lookup=("mixed",))
    headers = sealed_table.read_manifest(spark, ring, path)
    cases = [([("id", "<", 30)], 1), ([("id", "in", [5, 19_999, -3])], 2), ([("mixed", "=", 77)], 3), ([("mixed", "in", [20_001])], 0),
             ([("day", ">=", dt.date(2025, 6, 1))], 3), ([("name", "=", "k12345")], 1), ([("third", ">", 6600.5)], 2),
             ([("id", ">=", 100), ("id", "<=", 90)], 1), ([("even", "=", True), ("id", "<", 9)], 1)]
    for filters, most in cases:
        got = open_sealed_table(spark, ring, path, columns=["id"], filters=filters)
        condition = F.lit(True)
        for column, comparison, value in filters:
            condition &= compared(F.col(column), comparison, value)
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in rows.where(condition).select("id").collect()), filters
        held = sealed_table.matching_blocks(spark, ring, path, headers, filters).groupBy("held").count().collect()
        counts = {r.held: r["count"] for r in held}
        assert counts.get(True, 0) <= most < sum(counts.values()), filters


def test_sealing_in_session_leaves_no_files(spark, monkeypatch):
    rows = spark.createDataFrame(ROWS * 20, SCHEMA).repartition(3)
    monkeypatch.setattr(sealed_table, "new_run_dir", lambda *_: 1 / 0)
    root = local_path(checkpoint_root(spark))
    before = {os.path.join(d, f) for d, _, names in os.walk(os.path.dirname(root)) for f in names}
    kept = sealed_table.SessionTable(rows, ring_of(spark, "me"), "me", block_bytes=1024)
    assert sorted(map(str, kept.open().collect())) == sorted(map(str, rows.collect()))
    assert {os.path.join(d, f) for d, _, names in os.walk(os.path.dirname(root)) for f in names} == before
    assert "ct" in kept.blocks.columns and "payload" not in kept.blocks.columns
    kept.manifest[0] = (99, 1)
    with pytest.raises(TamperError):
        kept.open()
    kept.release()
