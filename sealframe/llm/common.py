"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.workspace import new_run_dir

NULL_ID = -(1 << 63)  # rows without an id count as one document that precedes all others
BROADCAST_ROWS = 1_000_000


def doc_key(id_col: str, text_col: str) -> list[Column]:
    """Columns ``_id`` and ``_hash`` that name a document; rows equal in id and text share them."""
    return [F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID)).alias("_id"),
            F.xxhash64(F.col(text_col)).alias("_hash")]


def free_prefix(df: DataFrame) -> str:
    """Underscores with which no column of ``df`` begins, for helper columns that clash with none."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor costs no more than its own tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the narrow written table ``df`` has at most ``rows`` rows, else leave a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into shorter ones, so that few texts are Python strings at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def signed(value: int) -> int:
    """An unsigned 64-bit integer as the signed one with the same bits."""
    return value - (1 << 64) if value >> 63 else value
