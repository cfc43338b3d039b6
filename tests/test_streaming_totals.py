"""Totals over a stream do not depend on how it is cut into batches, stopped and restarted."""
import datetime as dt

import pytest

from sealframe.functions.keyring import Keyring
from sealframe.streaming import totals
from sealframe.workspace import new_run_dir

SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, value double"
DAY = dt.datetime(2026, 3, 1, 23, 59)
WAVES = [
    [(1, DAY, 7, 1.5), (1, DAY, 7, 1.5), (2, DAY, None, 2.0)],
    [(3, DAY - dt.timedelta(days=40), 7, None), (4, None, 7, 4.0)],
    [(5, DAY, 7, 0.5), (6, DAY, None, None)],
]


def rows(df):
    return {(r.user_id, r.day): (r.n, r.total) for r in df.collect()}


def test_totals_survive_restarts_and_merging(spark, monkeypatch):
    monkeypatch.setattr(totals, "MERGE_EVERY", 2)
    run = new_run_dir(spark, "totals_test")
    ring = Keyring.generated(spark, [totals.HOLDER])
    assert totals.read_totals(spark, ring, f"{run}/out").count() == 0
    for wave in WAVES:
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/events")
        events = spark.readStream.schema(SCHEMA).parquet(f"{run}/events")
        totals.start_totals(spark, events, ring, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    got = rows(totals.read_totals(spark, ring, f"{run}/out"))
    day = DAY.date()
    assert got == {(7, day): (3, 3.5), (None, day): (2, 2.0), (7, dt.date(2026, 1, 20)): (1, None), (7, None): (1, 4.0)}
    assert got == rows(totals.daily_totals(spark.createDataFrame(sum(WAVES, []), SCHEMA)))
    with pytest.raises(Exception):
        totals.read_totals(spark, Keyring.generated(spark, [totals.HOLDER]), f"{run}/out").collect()
