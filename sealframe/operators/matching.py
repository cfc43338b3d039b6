"""Pairing each row with the one of another set whose value is nearest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.operators.numbering import running_totals
from sealframe.sources.sealed_table import sealed_step


def nearest(rows: DataFrame, others: DataFrame, by: str, value: str, id_col: str) -> DataFrame:
    """``rows`` with ``match``: the row of ``others`` with the same ``by`` whose ``value`` is nearest.

    Ties go to the smaller ``id_col``, and a match without an id is taken last.  ``match`` is null where ``by`` or
    ``value`` is null, or where no row of ``others`` has the same ``by``.  Rows of ``others`` without a value match nothing.

    Only distinct values are put in order, each with its best row of ``others``.  From there the nearest
    row below and above is a running maximum over chunks of the value, so neither pairs of rows nor all rows of one
    ``by`` ever meet in one task.
    """
    number = F.nanvl(F.col(value).cast("double"), F.lit(None))
    known = others.where(number.isNotNull())
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.struct("*").alias("row"))).alias("_first")
    places = known.groupBy(F.col(by).alias("_by"), number.alias("_at")).agg(first)
    asked = rows.select(F.col(by).alias("_by"), number.alias("_at")).where("_by IS NOT NULL AND _at IS NOT NULL").distinct()
    points = asked.join(places, ["_by", "_at"], "full").where("_by IS NOT NULL").withColumn("_back", -F.col("_at"))
    points = sealed_step(points)  # running totals read their input twice
    for name, order in (("_below", "_at"), ("_above", "_back")):
        held = F.when(F.col("_first").isNotNull(), F.struct(F.col(order).alias("at"), F.col("_first").alias("first")))
        points = running_totals(points, ["_by"], order, maxes={name: held}, chunk_expr=F.floor(order)).drop("_chunk")
    gaps = [F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(f"{side}.at") - F.col(order)).alias("gap"), F.col(f"{side}.first").alias("first")))
            for side, order in (("_below", "_at"), ("_above", "_back"))]
    found = points.select("_by", "_at", F.least(*gaps)["first"]["row"].alias("match"))
    keyed = rows.select(F.struct("*").alias("_row"), F.col(by).alias("_by"), number.alias("_at"))
    return keyed.join(found, ["_by", "_at"], "left").select("_row.*", "match")
