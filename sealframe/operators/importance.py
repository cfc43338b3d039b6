"""Feature importance and split statistics over node tables of many models.

Every statistic is a grouping of split rows by (model_id, feature); linear
models have no splits and are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LinearModelError(ValueError):
    """Tree statistics asked of a linear model."""


def refuse_linear(models: DataFrame, model_ids: list[int]) -> None:
    bad = [r[0] for r in models.where(F.col("model_id").isin(model_ids) & (F.col("booster") == "gblinear"))
           .select("model_id").collect()]
    if bad:
        raise LinearModelError(f"tree statistics are undefined for linear models: {bad}")


def splits(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("Feature") != "Leaf")


def importance(nodes: DataFrame) -> DataFrame:
    """model_id, feature, weight, gain, total_gain, cover, total_cover (means ignore missing statistics)."""
    return (splits(nodes).groupBy("model_id", F.col("Feature").alias("feature"))
            .agg(F.count(F.lit(1)).alias("weight"),
                 F.avg("Gain").alias("gain"), F.sum("Gain").alias("total_gain"),
                 F.avg("Cover").alias("cover"), F.sum("Cover").alias("total_cover")))


def split_value_histogram(nodes: DataFrame, bins: int | None = None) -> DataFrame:
    """Equal-width histogram of each feature's thresholds: model_id, feature, split_value (right edge), count.

    Bins: ``max(min(distinct thresholds, bins), 1)``, or the distinct count when
    ``bins`` is unset.  A range of zero width is widened by 0.5 on each side; a
    value on the top edge falls in the last bin; empty bins are dropped.
    """
    t = splits(nodes).where(F.col("Split").isNotNull()).select("model_id", F.col("Feature").alias("feature"),
                                                                F.col("Split").alias("t"))
    k_expr = F.count_distinct("t")
    if bins is not None:
        k_expr = F.least(k_expr, F.lit(bins))
    stats = t.groupBy("model_id", "feature").agg(
        F.greatest(k_expr, F.lit(1)).alias("k"), F.min("t").alias("lo0"), F.max("t").alias("hi0"))
    stats = stats.select("model_id", "feature", "k",
                         F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                         F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    d = t.join(stats, ["model_id", "feature"])
    step = (F.col("hi") - F.col("lo")) / F.col("k")

    def edge(i):
        return F.when(i >= F.col("k"), F.col("hi")).otherwise(F.col("lo") + i * step)

    raw = F.floor((F.col("t") - F.col("lo")) * (F.col("k") / (F.col("hi") - F.col("lo")))).cast("int")
    raw = F.when(raw >= F.col("k"), F.col("k") - 1).otherwise(raw)
    d = d.withColumn("b", raw)
    d = d.withColumn("b", F.when(F.col("t") < edge(F.col("b")), F.col("b") - 1).otherwise(F.col("b")))
    d = d.withColumn("b", F.when((F.col("t") >= edge(F.col("b") + 1)) & (F.col("b") != F.col("k") - 1),
                                 F.col("b") + 1).otherwise(F.col("b")))
    return (d.groupBy("model_id", "feature", "b")
            .agg(F.count(F.lit(1)).alias("count"), F.first(edge(F.col("b") + 1)).alias("split_value"))
            .select("model_id", "feature", "split_value", "count"))
