"""Ordered running totals per group without a global or per-group window.

A window partitioned by file would put a whole file in one task, and one file
may hold a third of all rows.  Instead rows are cut into fixed chunks of the
ordering key; totals are computed inside each chunk, the chunk totals (a table
1/CHUNK the size of the input) are prefix-summed per group, and the two are
added.  The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16
BLANK_LINE = r"^[ \t\r\n]*$"


def running_totals(df: DataFrame, group: list[str], order: str | list[str], sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None, chunk: int = CHUNK,
                   prepartitioned: bool = False, chunk_expr: Column | None = None,
                   group_totals: dict[str, str] | None = None) -> DataFrame:
    """Add inclusive running sums and maxima per ``group`` in ``order`` (an integer key >= 0).

    ``sums``/``maxes`` map output names to column expressions.  When the caller
    already hash-partitioned ``df`` by ``group + ['_chunk']`` it passes
    ``prepartitioned`` and must have added ``_chunk`` itself.  With several
    ``order`` columns, ``chunk_expr`` must rise with them.  ``group_totals``
    maps extra output names to sums whose whole-group total they receive,
    taken from the same chunk totals (no second pass over the rows).
    """
    group_totals = group_totals or {}
    sums = sums or {}
    maxes = maxes or {}
    order = [order] if isinstance(order, str) else order
    if chunk_expr is None:
        chunk_expr = F.floor(F.col(order[0]) / F.lit(chunk))
    d = df if prepartitioned else df.withColumn("_chunk", chunk_expr)
    keys = group + ["_chunk"]
    if not prepartitioned:
        d = d.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name, c in sums.items():
        d = d.withColumn(f"__rt_v_{name}", c).withColumn(f"__rt_in_{name}", F.sum(f"__rt_v_{name}").over(w))
    for name, c in maxes.items():
        d = d.withColumn(f"__rt_m_{name}", c).withColumn(f"__rt_im_{name}", F.max(f"__rt_m_{name}").over(w))
    aggs = [F.sum(f"__rt_v_{n}").alias(f"__rt_ct_{n}") for n in sums] + [F.max(f"__rt_m_{n}").alias(f"__rt_cm_{n}") for n in maxes]
    totals = d.groupBy(*keys).agg(*aggs)
    wc = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    wg = Window.partitionBy(*group)
    offs = totals.select(*keys, *[F.coalesce(F.sum(f"__rt_ct_{n}").over(wc), F.lit(0)).alias(f"__rt_off_{n}") for n in sums],
                         *[F.max(f"__rt_cm_{n}").over(wc).alias(f"__rt_offm_{n}") for n in maxes],
                         *[F.sum(f"__rt_ct_{src}").over(wg).alias(name) for name, src in group_totals.items()])
    out = d.join(offs, keys)
    for n in sums:
        out = out.withColumn(n, F.col(f"__rt_off_{n}") + F.col(f"__rt_in_{n}"))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"__rt_offm_{n}"), F.col(f"__rt_im_{n}")))
    drop = [c for c in out.columns if c.startswith("__rt_")]
    return out.drop(*drop)


def state_before(df: DataFrame, group: list[str], order: str, from_false: Column, from_true: Column, name: str) -> DataFrame:
    """Add the boolean state in which each row is met when every row may change it.

    ``from_false`` and ``from_true`` say in which state a row leaves what it meets in either state; a
    group starts with false.  ``df`` must be hash-partitioned by ``group`` and ``_chunk``, as ``dedupe_lines``
    leaves it.  A row either fixes the state, turns it round or keeps it, so the state after some rows is
    that of the last fixing one, turned round as often as later rows say.  Each chunk of rows is
    itself such a change, and those of a group's chunks are combined in the same way.
    """
    def changes(rows: DataFrame, keys: list[str], by: str) -> tuple[DataFrame, Column]:
        """Rows with running changes before them, and the state they meet if their partition starts with ``_entry``."""
        order_by = Window.partitionBy(*keys).orderBy(by)
        turns = F.sum(F.col("_turns").cast("bigint")).over(order_by.rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("_turned", turns)
        rows = rows.withColumn("_fix", F.when(F.col("_fixes"), F.struct(F.col(by).alias("at"), F.col("_to").alias("to"), "_turned")))
        rows = rows.withColumn("_last", F.max("_fix").over(order_by.rowsBetween(Window.unboundedPreceding, -1)))
        return rows, state(F.col("_last"), F.col("_turned") - F.col("_turns").cast("bigint"))

    def state(last: Column, turned: Column) -> Column:
        odd = (turned - F.coalesce(last["_turned"], F.lit(0))) % 2 == 1
        return F.coalesce(last["to"], F.col("_entry")) != odd

    keys = [*group, "_chunk"]
    rows = df.withColumns({"_fixes": from_false == from_true, "_turns": from_false & ~from_true, "_to": from_false})
    rows, met = changes(rows, keys, order)
    whole = rows.groupBy(*keys).agg(F.max("_fix").alias("_f"), F.max("_turned").alias("_t"))
    odd = (F.col("_t") - F.coalesce(F.col("_f._turned"), F.lit(0))) % 2 == 1
    whole = whole.select(*keys, F.col("_f").isNotNull().alias("_fixes"), (F.col("_f").isNull() & odd).alias("_turns"),
                         (F.col("_f.to") != odd).alias("_to"), F.lit(False).alias("_entry"))
    whole, start = changes(whole, group, "_chunk")
    return (rows.join(whole.select(*keys, start.alias("_start")), keys).withColumnRenamed("_start", "_entry")
            .withColumn(name, met).drop("_fixes", "_turns", "_to", "_turned", "_fix", "_last", "_entry"))


def dedupe_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
                 chunk: int = CHUNK) -> DataFrame:
    """One row per (file, line number), hash-partitioned by (file, chunk) with ``_chunk`` added.

    Rows equal in file and line number are copies of one line.
    """
    d = lines.withColumn("_chunk", F.floor((F.col(line_col) - 1) / F.lit(chunk)))
    return d.repartition(file_col, "_chunk").dropDuplicates([file_col, "_chunk", line_col])


def number_lines(lines: DataFrame, blank: str = BLANK_LINE, file_col: str = "file_name",
                 line_col: str = "line_no", text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Number each file's non-blank lines from 1 in line order and attach the file's total.

    Output: file, line number, ``idx``, ``total``, plus ``keep`` columns (the text by default).
    """
    keep = [text_col] if keep is None else keep
    d = lines.select(file_col, line_col, *[c for c in keep if c not in (file_col, line_col)])
    if text_col in d.columns:  # looked at before the shuffle, so that counting a chunk's lines moves no text
        d = d.withColumn("_blank", F.coalesce(F.col(text_col), F.lit("")).rlike(blank))
    d = dedupe_lines(d, file_col, line_col)
    d = d.where(~F.col("_blank")) if text_col in keep else d
    numbered = running_totals(d, [file_col], line_col, sums={"idx": F.lit(1).cast("bigint")},
                              prepartitioned=True, group_totals={"total": "idx"})
    return numbered.select(file_col, line_col, "idx", F.col("total").cast("bigint").alias("total"),
                           *[c for c in keep if c not in (file_col, line_col)])
