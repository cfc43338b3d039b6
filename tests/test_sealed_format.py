"""The sealed format as a data source, beside the functions that read and write the same tables."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sealframe.functions.aes import open_bytes, seal_bytes
from sealframe.functions.crypto import open_sealed, seal
from sealframe.functions.keyring import Keyring
from sealframe.sources.sealed_format import register_sealed_format
from sealframe.sources.sealed_table import open_sealed_table, write_sealed
from sealframe.workspace import local_path, new_run_dir


@pytest.mark.parametrize("size", [16, 24, 32])
def test_python_and_spark_open_each_others_data(spark, size):
    key = bytes(range(size))  # made up for the test
    row = spark.createDataFrame([(bytearray(b"text" * 99), bytearray(key), bytearray(seal_bytes(b"", key, "b")))], "v binary, k binary, s binary")
    got = row.select(seal(F.col("v"), F.col("k"), F.lit("a")), open_sealed(F.col("s"), F.col("k"), F.lit("b"))).first()
    assert open_bytes(bytes(got[0]), key, "a") == b"text" * 99 and bytes(got[1]) == b""
    for data, aad in ((bytes(got[0]), "other"), (bytes(got[0][:-1]) + b"x", "a")):
        with pytest.raises(ValueError):
            open_bytes(data, key, aad)


def rows_of(spark, low, high):
    return spark.range(low, high, 1, 3).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("é "), "id")).alias("name"),
                                               F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("day"),
                                               F.timestamp_seconds("id").alias("at"), (F.col("id") / 7).cast("float").alias("x"))


def test_load_by_format_name_and_path(spark):
    ring, path = Keyring.generated(spark, ["a", "b c/ö"]), new_run_dir(spark, "format")
    register_sealed_format(spark, ring)
    first, second = rows_of(spark, 0, 500), rows_of(spark, 500, 800)
    write_sealed(first, ring, path, owner="a", block_bytes=2048, mode="append")
    second.write.format("sealed").option("owner", "b c/ö").mode("append").save(path)
    back = spark.read.format("sealed").load(path)
    assert back.schema == open_sealed_table(spark, ring, path).schema
    whole = sorted(map(tuple, first.unionByName(second).collect()))
    assert sorted(map(tuple, back.collect())) == whole == sorted(map(tuple, open_sealed_table(spark, ring, path).collect()))
    some = spark.read.format("sealed").option("columns", "day,id").option("owners", "a").load(path)
    assert some.columns == ["day", "id"] and some.count() == 500
    assert sorted(r.id for r in back.where("id IN (3, 499, 700, 9999) AND name IS NOT NULL").collect()) == [499, 700]
    assert back.where(F.col("day") < dt.date(2020, 1, 11)).count() == 10
    with pytest.raises(Exception, match="do not fit"):
        second.select("id").write.format("sealed").option("owner", "a").mode("append").save(path)
    register_sealed_format(spark, Keyring.generated(spark, ["a", "b c/ö"]), "otherkeys")
    with pytest.raises(Exception, match="another key"):
        spark.read.format("otherkeys").load(path)


def test_blocks_without_a_match_stay_sealed_and_lost_files_are_noticed(spark):
    ring, path = Keyring.generated(spark, ["a"]), new_run_dir(spark, "format")
    register_sealed_format(spark, ring)
    write_sealed(rows_of(spark, 0, 3000), ring, path, owner="a", block_bytes=4096)
    folder = local_path(path) + "/data"
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))
    with open(files[0], "rb") as file:
        content = file.read()
    # made up: every ciphertext of the first file is spoilt, which only a reader that opens them notices
    spoilt = spark.read.parquet(files[0]).withColumn("ct", F.lit(bytearray(40)))
    spoilt.coalesce(1).sortWithinPartitions("block_id").write.parquet(f"{path}-spoilt")
    (new,) = [f for f in os.listdir(local_path(path) + "-spoilt") if f.endswith(".parquet")]
    with open(f"{local_path(path)}-spoilt/{new}", "rb") as source, open(files[0], "wb") as target:
        target.write(source.read())
    crc = os.path.join(os.path.dirname(files[0]), f".{os.path.basename(files[0])}.crc")
    assert content and os.path.exists(crc)
    table = spark.read.format("sealed").load(path)
    assert table.where("id >= 2990").count() == 10
    with pytest.raises(Exception, match="altered"):
        table.where("id < 10").collect()
    with open(files[1], "wb") as target:
        target.write(content)
    with pytest.raises(Exception, match="manifest"):
        spark.read.format("sealed").load(path).collect()
