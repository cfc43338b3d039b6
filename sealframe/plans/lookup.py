"""Finding everything held on a few customers in large sealed tables.

Tables are sealed in order of the key that they are searched by, with Bloom filters of it.  Keys found in one
table become a condition on the next, so most blocks of either stay sealed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.keyring import Keyring
from sealframe.sources.block_stats import Filter
from sealframe.sources.sealed_format import register_sealed_format
from sealframe.sources.sealed_table import matching_blocks, read_manifest, write_sealed
from sealframe.sources.tables import table
from sealframe.workspace import new_run_dir

SEARCHED = {"customer": "c_custkey", "orders": "o_custkey", "lineitem": "l_orderkey"}
BLOCK_BYTES = 1 << 16  # small blocks: a search opens few rows beside those it wants
CONDITION_KEYS = 10_000


def rows_with_keys(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, list[Filter]]:
    """Rows whose ``key`` is among the values of the one-column frame ``wanted``, and the filter that reached the reader.

    Up to ``CONDITION_KEYS`` values become a condition; more are joined, and then every block is opened.
    """
    values = [r[0] for r in wanted.where(F.col(wanted.columns[0]).isNotNull()).distinct().limit(CONDITION_KEYS + 1).collect()]
    if len(values) > CONDITION_KEYS:
        return rows.join(wanted.toDF(key).distinct(), key, "left_semi"), []
    return rows.where(F.col(key).isin(values)), [(key, "in", values)]


def customer_records(spark: SparkSession, paths: dict[str, str], wanted: Column) -> tuple[DataFrame, dict[str, list[Filter]]]:
    """Customers that meet ``wanted``, each with its orders and their lines, from tables sealed at ``paths``."""
    held = {name: spark.read.format("sealed").load(path) for name, path in paths.items()}
    customers = held["customer"].where(wanted).select("c_custkey", "c_name")
    orders, by_customer = rows_with_keys(held["orders"].select("o_custkey", "o_orderkey", "o_totalprice"), "o_custkey",
                                         customers.select("c_custkey"))
    lines, by_order = rows_with_keys(held["lineitem"].select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"),
                                     "l_orderkey", orders.select("o_orderkey"))
    found = (customers.join(orders, F.col("c_custkey") == F.col("o_custkey"), "left")
             .join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left").drop("o_custkey", "l_orderkey"))
    return found, {"orders": by_customer, "lineitem": by_order}


def opened_blocks(spark: SparkSession, ring: Keyring, paths: dict[str, str], filters: dict[str, list[Filter]]) -> DataFrame:
    """Per searched table, how many blocks its filters open and how many stay sealed: table_name, opened, skipped."""
    report = []
    for name, conditions in filters.items():
        headers = read_manifest(spark, ring, paths[name])
        held = matching_blocks(spark, ring, paths[name], headers, conditions)
        counts = held.agg(*[F.coalesce(F.sum(c.cast("bigint")), F.lit(0)) for c in (F.col("held"), ~F.col("held"))]).first()
        report.append((name, *counts))
    return spark.createDataFrame(report, "table_name string, opened bigint, skipped bigint")


def customer_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every five-hundredth customer with all orders and order lines, from sealed tables into a sealed result."""
    ring, run = Keyring.generated(spark, ["holder"]), new_run_dir(spark, "customer_lookup")
    register_sealed_format(spark, ring)
    paths = {name: f"{run}/{name}" for name in SEARCHED}
    for name, key in SEARCHED.items():
        rows = table(spark, root, name).repartitionByRange(key).sortWithinPartitions(key)
        write_sealed(rows, ring, paths[name], owner="holder", lookup=(key,), block_bytes=BLOCK_BYTES)
    found, filters = customer_records(spark, paths, F.col("c_custkey") % 500 == 0)
    opened_blocks(spark, ring, paths, filters).write.parquet(f"{run}/opened")
    found.write.format("sealed").option("owner", "holder").mode("append").save(f"{run}/result")
    return spark.read.format("sealed").load(f"{run}/result")


CUSTOMER_RECORDS_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_totalprice, l_linenumber, l_partkey, l_quantity, l_extendedprice
FROM customer LEFT JOIN orders ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_custkey % 500 = 0"""
