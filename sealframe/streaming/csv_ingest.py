"""Continuous CSV ingest: files landing in a folder become sealed tables as they arrive.

A landing folder receives Parquet files of CSV lines (``file_name, line_no,
line, dataset, written_at, arrived_at``), each source file landing whole in
one write.  A Structured Streaming file source picks up new files in arrival
order, late ones included (there is no watermark: nothing is dropped).  Every
micro-batch runs the batch ingest on its lines: records are assembled, typed
and checked, accepted rows are appended to their dataset's sealed table under
the owner's key and refused records to a sealed quarantine.

Exactly once: after a stop, the query restarts from its checkpoint and replays
an unfinished batch with the same files.  Every append is named after its batch,
so tables that the batch had reached before the stop are left as they are and
the others are completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealframe.functions.keyring import Keyring
from sealframe.plans.ingest import dataset_keyring, group_id, ingest_sql
from sealframe.sources.sealed_table import open_sealed_table

LANDING_SCHEMA = ("file_name string, line_no bigint, line string, dataset string, "
                  "written_at timestamp, arrived_at timestamp")
REPORT_COLUMNS = ["dataset", "files", "rows", "rejected"]


def _batch_writer(specs: DataFrame, owners: DataFrame, out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        _, report = ingest_sql(batch.sparkSession, batch, specs, owners, out, batch=str(batch_id))
        files = batch.groupBy("dataset").agg(F.count_distinct("file_name").alias("files"))
        (report.join(files, "dataset", "left")
         .select("dataset", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "rows", "rejected")
         .where((F.col("files") > 0) | (F.col("rows") > 0) | (F.col("rejected") > 0))
         .coalesce(1).write.mode("overwrite").parquet(f"{out}/reports/{batch_id:012d}"))

    return process


def start_csv_ingest(spark: SparkSession, landing: str, specs: DataFrame, owners: DataFrame, out: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting files from ``landing``; the query resumes from ``checkpoint`` if it ran before.

    With ``available_now`` the query takes every file present and stops;
    otherwise it polls every ``processing_time``.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing)
    writer = (stream.writeStream.foreachBatch(_batch_writer(specs, owners, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def ingest_report(spark: SparkSession, out: str) -> DataFrame:
    """Totals over every finished micro-batch: dataset, files, rows, rejected."""
    reports = spark.read.parquet(f"{out}/reports/*")
    return (reports.groupBy("dataset")
            .agg(F.sum("files").cast("bigint").alias("files"), F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("rejected").cast("bigint").alias("rejected")))


def open_ingested(spark: SparkSession, out: str, specs: DataFrame, owners: DataFrame, dataset: str) -> DataFrame:
    """All rows of a dataset that finished appends have brought so far."""
    spec = specs.where(F.col("dataset") == dataset)
    ring = dataset_keyring(Keyring(owners), spec)
    return open_sealed_table(spark, ring, f"{out}/tables/{group_id(spec.first()['schema_line'])}", owners=[dataset]).drop("_ds")
