"""Continuous CSV ingest: restarts resume exactly once and match the batch ingest."""
import datetime as dt

import pytest
from pyspark.sql import functions as F
from sealframe.streaming.csv_ingest import LANDING_SCHEMA, _batch_writer, ingest_report, open_ingested
from sealframe.workspace import new_run_dir

# made-up keys for the test's two owners
OWNERS = [("alpha", bytearray(b"k" * 16)), ("beta", bytearray(b"q" * 32))]
SPECS = [("ds_a", "alpha", "sql", "id:integer,name:string", "sealed/ds_a.enc"),
         ("ds_b", "beta", "sql", "id:integer,name:string", "sealed/ds_b.enc")]
T0 = dt.datetime(2026, 1, 1)


def file_rows(name, dataset, lines, arrived_day):
    return [(name, i + 1, text, dataset, T0, T0 + dt.timedelta(days=arrived_day)) for i, text in enumerate(lines)]


FILES = [
    file_rows("a1.csv", "ds_a", ["id,name", "1,x", '2,"multi', 'line"', "bad", "3,z"], 1),
    file_rows("b1.csv", "ds_b", ["id,name", "10,p", "", "11,q"], 2),
    file_rows("a2.csv", "ds_a", ["﻿id,name", "4,w", "5,5.5"], 40),   # a late file
]


def frames(spark):
    owners = spark.createDataFrame(OWNERS, "owner string, sym_key binary")
    specs = spark.createDataFrame(SPECS, "dataset string, owner string, enc_format string, schema_line string, dst_path string")
    return owners, specs


def test_replayed_batch_rewrites_the_same_output(spark):
    owners, specs = frames(spark)
    out = new_run_dir(spark, "replay")
    batch = spark.createDataFrame(FILES[0], LANDING_SCHEMA)
    write = _batch_writer(specs, owners, out)
    write(batch, 0)
    write(batch, 0)
    got = ingest_report(spark, out).where(F.col("dataset") == "ds_a").collect()[0]
    assert (got.files, got.rows, got.rejected) == (1, 3, 1)
    assert open_ingested(spark, out, specs, owners, "ds_a").count() == 3
