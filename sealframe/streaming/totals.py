"""Running totals over a stream of events, with nothing readable on disk.

Every micro-batch seals the totals of its own rows as one small table named after the batch.  After a stop
the query replays an unfinished batch with the same files and overwrites the same table, so each row
counts exactly once.  Spark's own checkpoint holds file names only: no operator of the stream keeps state.
Every ``MERGE_EVERY`` batches the tables so far are merged into one, so that few have to be opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealframe.functions.keyring import Keyring
from sealframe.sources.sealed_table import open_sealed_table, write_sealed
from sealframe.sources.tables import exists, list_dirs, table
from sealframe.workspace import new_run_dir

MERGE_EVERY = 32
KEYS = ["user_id", "day"]
HOLDER = "totals"


def daily_totals(events: DataFrame) -> DataFrame:
    """Rows and summed value per user and day; null users and days are groups of their own."""
    return events.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))


def _merged(spark: SparkSession, ring: Keyring, out: str, before: int | None = None) -> DataFrame | None:
    """Totals of all batches (those with a number under ``before``): the latest merged table and what came after."""
    def numbers(kind: str) -> list[int]:
        # a table whose manifest is not complete belongs to a batch that is still running
        return sorted(n for n in map(int, list_dirs(spark, f"{out}/{kind}")) if (before is None or n < before)
                      and exists(spark, f"{out}/{kind}/{n}/_manifest/_SUCCESS"))

    merged = numbers("merged")[-1:]
    paths = [f"{out}/merged/{n}" for n in merged] + [
        f"{out}/batches/{n}" for n in numbers("batches") if not merged or n > merged[0]]
    if not paths:
        return None
    parts = reduce(DataFrame.unionByName, [open_sealed_table(spark, ring, p) for p in paths])
    return parts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def start_totals(spark: SparkSession, events: DataFrame, ring: Keyring, out: str, checkpoint: str) -> StreamingQuery:
    """Add all rows of the stream ``events`` that are there to the totals under ``out``, then stop.

    The query resumes from ``checkpoint``.  ``ring`` has the key of the member ``totals``, which later
    starts need again.
    """
    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        write_sealed(daily_totals(batch), ring, f"{out}/batches/{number}", owner=HOLDER)
        if number % MERGE_EVERY == MERGE_EVERY - 1:
            write_sealed(_merged(session, ring, out, number + 1), ring, f"{out}/merged/{number}", owner=HOLDER)

    return (events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_totals(spark: SparkSession, ring: Keyring, out: str) -> DataFrame:
    """The totals of all finished batches: user_id, day, n, total."""
    found = _merged(spark, ring, out)
    return found if found is not None else spark.createDataFrame([], "user_id bigint, day date, n bigint, total double")


def streaming_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per user of the events table, read as a stream of its files."""
    run = new_run_dir(spark, "streaming_totals")
    ring = Keyring.generated(spark, [HOLDER])
    schema = table(spark, root, "events").schema
    # the braces make the path a pattern: a stream reads patterns and folders, not single files
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1000).parquet(f"{root}/{{events}}.parquet")
    start_totals(spark, events, ring, f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return read_totals(spark, ring, f"{run}/totals")


DAILY_TOTALS_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n, sum(value) AS total FROM events GROUP BY ALL"""
