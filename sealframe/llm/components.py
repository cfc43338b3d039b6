"""Connected components of a graph given by its links, as repeated joins on small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import saved


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours (its smaller ones unless ``both_ways``) on the smallest node around it."""
    around = links.select("a", "b")
    if both_ways:
        around = around.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hung = around.join(least, "a")
    if both_ways:
        hung = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return hung.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and self-links do not matter.  Every
    round hangs nodes on smaller ones, first over all neighbours and then over the smaller ones, until
    nothing moves; the number of rounds grows with the logarithm of the longest chain.
    """
    state = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    signature = None
    while True:
        digest = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).collect()[0]
        if tuple(digest) == signature or digest[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        signature = tuple(digest)
        state = saved(_stars(_stars(state, both_ways=True), both_ways=False), "links")
