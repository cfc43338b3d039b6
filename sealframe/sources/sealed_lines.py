"""Sealed line files: each non-blank line encrypted on its own, bound to its place.

A sealed record is ``idx,total;`` followed by base64 of the AES-GCM output,
with ``idx,total`` as additional authenticated data, so a line cannot move to
another position or to a file of another length without failing to open.  The
output holds one folder per owner and source file, each written as text in
``idx`` order (records are range-partitioned so that part files follow it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sealframe.functions.crypto import b64, open_sealed, seal, try_open
from sealframe.functions.keyring import Keyring

LINE_RECORD = T.StructType([T.StructField("value", T.StringType()),
                            T.StructField("owner", T.StringType()),
                            T.StructField("file_name", T.StringType())])


def seal_lines(numbered: DataFrame, ring: Keyring, path: str, owner_col: str = "owner") -> None:
    """Write (file_name, idx, total, line, owner) rows as sealed line files under ``path``.

    A line whose owner has no usable key fails the write; none is left out.
    """
    prefix = F.concat_ws(",", F.col("idx").cast("string"), F.col("total").cast("string"))
    # lines are dealt before they are sealed: finding the ranges reads every row once more
    dealt = (numbered.withColumnRenamed(owner_col, "owner").select("owner", "file_name", "idx", "total", "line")
             .repartitionByRange("owner", "file_name", "idx").sortWithinPartitions("owner", "file_name", "idx"))
    keyed = ring.attach(dealt, "owner", how="left")
    record = F.when(F.col("_key").isNull(), F.raise_error(
        F.concat(F.lit("no usable key for owner "), F.coalesce(F.col("owner"), F.lit("NULL"))))
    ).otherwise(F.concat(prefix, F.lit(";"), b64(seal(F.col("line"), F.col("_key"), prefix))))
    keyed.select("owner", "file_name", record.alias("value")).write.mode("overwrite").partitionBy("owner", "file_name").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw sealed records with their split prefix and physical position."""
    raw = spark.read.schema(LINE_RECORD).text(path)
    prefix = F.substring_index("value", ";", 1)
    good_prefix = prefix.rlike(r"^[0-9]+,[0-9]+$") & F.col("value").contains(";")
    return raw.select(
        "owner", "file_name", "value",
        prefix.alias("prefix"), good_prefix.alias("prefix_ok"),
        F.when(good_prefix, F.split(prefix, ",")[0].cast("bigint")).alias("idx"),
        F.when(good_prefix, F.split(prefix, ",")[1].cast("bigint")).alias("total"),
        F.expr("substr(value, length(substring_index(value, ';', 1)) + 2)").alias("body"),
        F.regexp_extract(F.col("_metadata.file_name"), r"part-([0-9]+)", 1).cast("bigint").alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"))


def open_lines(spark: SparkSession, ring: Keyring, path: str) -> DataFrame:
    """Open sealed line files: file_name, idx, total, line.

    Any record whose prefix is malformed or whose tag does not verify under its
    owner's key fails the whole scan.
    """
    rec = read_records(spark, path)
    keyed = ring.attach(rec, "owner", how="left")
    line = F.when(~F.col("prefix_ok") | F.col("_key").isNull(),
                  F.raise_error(F.concat(F.lit("sealed line does not verify: "), F.col("file_name"))))\
        .otherwise(open_sealed(F.unbase64("body"), F.col("_key"), F.col("prefix")).cast("string"))
    return keyed.select("owner", "file_name", "idx", "total", line.alias("line"))


def try_open_lines(spark: SparkSession, ring: Keyring, path: str) -> DataFrame:
    """Records with ``line`` NULL where they do not verify, plus physical position."""
    rec = read_records(spark, path)
    keyed = ring.attach(rec, "owner", how="left")
    line = F.when(F.col("prefix_ok") & F.col("_key").isNotNull(),
                  try_open(F.try_to_binary(F.col("body"), F.lit("base64")), F.col("_key"), F.col("prefix")))
    return keyed.select("owner", "file_name", "idx", "total", line.cast("string").alias("line"),
                        "_part", "_start", "_row")
