"""Searching sealed tables: equal to a search of the plain tables, with few blocks opened."""
import duckdb
import pytest
from pyspark.sql import functions as F

from sealframe.functions.keyring import Keyring
from sealframe.plans import lookup
from sealframe.sources.sealed_format import register_sealed_format
from sealframe.sources.sealed_table import write_sealed
from sealframe.workspace import new_run_dir


def test_job_equals_a_search_of_the_plain_tables(spark, sf):
    con = duckdb.connect()
    for name in lookup.SEARCHED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf}/{name}.parquet'")
    want = con.execute(lookup.CUSTOMER_RECORDS_SQL).fetchall()
    got = lookup.customer_lookup_job(spark, sf)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and len(want) > 3


@pytest.mark.parametrize("most", [100, 1])  # keys as a condition, and as a join
def test_lookup_handles_missing_and_repeated_rows(spark, monkeypatch, most):
    monkeypatch.setattr(lookup, "CONDITION_KEYS", most)
    ring, run = Keyring.generated(spark, ["h"]), new_run_dir(spark, "lookup")
    register_sealed_format(spark, ring)
    tables = {
        "customer": spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "c_custkey bigint, c_name string"),
        "orders": spark.createDataFrame([(10, 1, 5.0), (11, 1, None), (12, None, 1.0), (13, 3, 1.0)] + [(n, n, 0.5) for n in range(100, 4000)],
                                        "o_orderkey bigint, o_custkey bigint, o_totalprice double"),
        "lineitem": spark.createDataFrame([(10, 1, 7, 1.0, 2.0)] * 2 + [(12, 1, 8, 1.0, 2.0), (13, 1, 9, 1.0, None)],
                                          "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double"),
    }
    for name, rows in tables.items():
        write_sealed(rows, ring, f"{run}/{name}", owner="h", lookup=(lookup.SEARCHED[name],), block_bytes=4096)
    paths = {name: f"{run}/{name}" for name in tables}
    found, filters = lookup.customer_records(spark, paths, F.col("c_custkey") < 3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, "a", 10, 5.0, 1, 7, 1.0, 2.0), (1, "a", 10, 5.0, 1, 7, 1.0, 2.0), (1, "a", 11, None, *[None] * 4), (2, None, *[None] * 6)], key=str)
    opened = {r.table_name: (r.opened, r.skipped) for r in lookup.opened_blocks(spark, ring, paths, filters).collect()}
    assert (opened["orders"][1] > 5 * opened["orders"][0]) == (most > 1)
