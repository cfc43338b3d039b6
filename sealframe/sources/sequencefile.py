"""Sealed blocks as Hadoop SequenceFiles of (IntWritable, BytesWritable) records.

One record per block: the key is the writing partition, the value is the write's
id (32 letters), the block id (8 bytes), its row count (4 bytes) and the ciphertext, so Hadoop tools can
read the files and the block stays bound to its position.  The sealed manifest
is written beside ``data/`` as for any sealed table.
"""

from __future__ import annotations

import struct

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sealframe.functions.keyring import Keyring
from sealframe.sources.sealed_table import MANIFEST_SCHEMA, OWNER, STORED_SCHEMA, WRITE, open_blocks, read_manifest

_HEAD = ">32sqi"  # write, block id, row count
_HEAD_SIZE = 44


def _to_record(row):
    return (int(row["block_id"]) >> 32, bytearray(struct.pack(_HEAD, row[WRITE].encode(), row["block_id"], row["n_rows"]) + bytes(row["ct"])))


def export_sequencefiles(spark: SparkSession, ring: Keyring, sealed_path: str, out: str, owner: str,
                         partitions: int | None = None) -> DataFrame:
    """Copy a sealed table's blocks of ``owner`` into ``out/data/part-NNNNN`` SequenceFiles.

    Returns one row per part file written: file_name, records, rows (those of the blocks that the
    owner's key opens; an altered block fails).  Partition i writes part-i.  ``out/schema`` holds the
    table's schema as JSON text.
    """
    headers = read_manifest(spark, ring, sealed_path, [owner])
    opened = open_blocks(spark, ring, sealed_path, headers).where(F.col("payload").isNotNull()).select(
        WRITE, "block_id", F.col("n_rows").alias("_opened"))
    blocks = (spark.read.schema(STORED_SCHEMA).parquet(f"{sealed_path}/data").where(F.col(OWNER) == owner)
              .select(WRITE, "block_id", "n_rows", "ct").join(opened, [WRITE, "block_id"]))
    rdd = blocks.rdd.map(lambda row: (_to_record(row), row["_opened"]))
    if partitions is not None:
        rdd = rdd.repartition(partitions)
    rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def stats(i, it):
        rows = [n for _, n in it]
        yield (f"part-{i:05d}", len(rows), sum(rows))

    counts = rdd.mapPartitionsWithIndex(stats).collect()
    rdd.map(lambda pair: pair[0]).saveAsSequenceFile(f"{out}/data")
    rdd.unpersist()
    spark.createDataFrame([(next(iter(headers.values()))["schema"],)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/schema")
    spark.read.schema(MANIFEST_SCHEMA).parquet(f"{sealed_path}/_manifest").where(F.col(OWNER) == owner) \
        .write.mode("overwrite").parquet(f"{out}/_manifest")
    return spark.createDataFrame(counts, "file_name string, records bigint, rows bigint")


def _parse(kv):
    write, block_id, n_rows = struct.unpack(_HEAD, bytes(kv[1][:_HEAD_SIZE]))
    return (write.decode(), block_id, n_rows, bytearray(kv[1][_HEAD_SIZE:]))


def import_sequencefiles(spark: SparkSession, path: str, dst: str, owner: str) -> None:
    """Turn SequenceFile records back into a sealed table's ``data/`` (empty files add nothing)."""
    rdd = spark.sparkContext.sequenceFile(f"{path}/data/part-*",
                                          "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.BytesWritable")
    schema = T.StructType([T.StructField(WRITE, T.StringType()), T.StructField("block_id", T.LongType()), T.StructField("n_rows", T.IntegerType()),
                           T.StructField("ct", T.BinaryType())])
    blocks = spark.createDataFrame(rdd.map(_parse), schema).withColumn(OWNER, F.lit(owner))
    # SequenceFiles may hold blocks in any order, a sealed table's files hold them in rising order
    blocks.sortWithinPartitions(WRITE, OWNER, "block_id").write.mode("overwrite").partitionBy(WRITE, OWNER).parquet(f"{dst}/data")
    spark.read.parquet(f"{path}/_manifest").write.mode("overwrite").parquet(f"{dst}/_manifest")
