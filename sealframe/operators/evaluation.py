"""How well scores tell positive rows from negative ones, per group and over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.operators.numbering import running_totals
from sealframe.operators.scoring import sigmoid
from sealframe.sources.sealed_table import sealed_step

LEAST = 1e-15  # probabilities are kept this far from 0 and 1, where the loss is infinite
CHUNKS_PER_UNIT = 4096


def logloss(positive: Column, probability: Column) -> Column:
    """The loss of one row whose label is ``positive`` (a boolean)."""
    p = F.least(F.greatest(probability.cast("double"), F.lit(LEAST)), F.lit(1 - LEAST))
    return -F.when(positive, F.log(p)).otherwise(F.log(1 - p))


def evaluate(scored: DataFrame, group: str, margin: str = "margin", label: str = "label") -> DataFrame:
    """Per value of the text column ``group``, and for all rows together (null): rows, positives, auc, logloss and error.

    Label 1 is positive, any other negative.  ``auc`` is the share of pairs of a positive and a negative row in
    which the positive one has the higher margin, equal margins counting half; null without such a pair.  Rows whose
    group is null count only among all rows; those without a margin do not count.

    Rows are first counted by margin, so what is sorted has one row per distinct margin, and running totals
    over chunks of the margin keep a group that holds most rows from landing in one task.
    """
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    counts = scored.where(F.col(margin).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(margin).alias("_margin")).agg(
        F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
    counts = sealed_step(counts)  # running totals read their input twice
    none = F.lit(None).cast("string")
    scopes = F.when(F.col("_group").isNull(), F.array(none)).otherwise(F.array(none, F.col("_group")))
    counts = counts.select(F.explode(scopes).alias("_in"), "_margin", "_pos", "_neg").groupBy(
        F.col("_in").isNull().alias("_all"), F.coalesce("_in", F.lit("")).alias("_key"), "_margin").agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    ranked = running_totals(counts, ["_all", "_key"], "_margin", sums={"_upto": F.col("_neg")},
                            chunk_expr=F.floor(F.col("_margin") * CHUNKS_PER_UNIT))
    p = sigmoid(F.col("_margin"))
    pos, neg = F.col("_pos").cast("double"), F.col("_neg").cast("double")
    loss = pos * logloss(F.lit(True), p) + neg * logloss(F.lit(False), p)
    wrong = F.when(p > 0.5, F.col("_neg")).otherwise(F.col("_pos"))
    sums = ranked.groupBy("_all", "_key").agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"), F.sum("_pos").alias("positives"),
        F.sum(pos * (F.col("_upto") - neg / 2)).alias("_won"), F.sum(loss).alias("_loss"), F.sum(wrong).alias("_wrong"))
    pairs = F.col("positives").cast("double") * (F.col("rows") - F.col("positives"))
    return sums.select(F.when(~F.col("_all"), F.col("_key")).alias(group), "rows", "positives", F.try_divide("_won", pairs).alias("auc"),
                       (F.col("_loss") / F.col("rows")).alias("logloss"), (F.col("_wrong") / F.col("rows")).alias("error"))
