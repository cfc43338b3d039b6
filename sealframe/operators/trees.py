"""Text dumps of boosted trees to one row per node, and back.

Split lines read ``<n>:[<f><<t>] yes=<a>,no=<b>,missing=<c>[,gain=<g>,cover=<v>]``;
an indicator split ``[<f>]`` has no threshold (and may lack ``missing``); a leaf
reads ``<n>:leaf=<v>[,cover=<v>]``; leading tabs give the depth.  Feature names
may themselves hold ``<`` or ``[``: the threshold is the numeric text after the
last ``<``.  Parsing is regular-expression work in the JVM; rendering walks one
tree at a time and prints numbers with nine significant digits, trailing zeros
trimmed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"[-+]?(?:[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?|inf|nan|-nan)"
SPLIT_RE = (r"^(\t*)([0-9]+):\[(.+?)(?:<(" + _NUMBER + r"))?\] yes=([0-9]+),no=([0-9]+)"
            r"(?:,missing=([0-9]+))?(?:,gain=([^,]+))?(?:,cover=([^,]+))?$")
LEAF_RE = r"^(\t*)([0-9]+):leaf=([^,]+)(?:,cover=([^,]+))?$"

NODE_COLUMNS = ["model_id", "Tree", "Node", "ID", "Feature", "Split", "Yes", "No", "Missing", "Gain", "Cover"]
TREE_BOOSTERS = ("gbtree", "dart")


def tree_rows(dumps: DataFrame) -> DataFrame:
    """tree_dumps rows once per (model_id, tree)."""
    return dumps.dropDuplicates(["model_id", "tree"])


def dump_lines(dumps: DataFrame) -> DataFrame:
    """One row per non-empty dump line: model_id, tree, with_stats, pos, text."""
    return (tree_rows(dumps)
            .select("model_id", "tree", "with_stats", F.posexplode(F.split("dump", "\n")).alias("pos", "text"))
            .where(F.length("text") > 0))


def parse_nodes(dumps: DataFrame) -> DataFrame:
    """Node table with depth and dump order: NODE_COLUMNS plus depth, pos, with_stats."""
    d = dump_lines(dumps)
    t = F.col("text")
    is_leaf = t.rlike(LEAF_RE)
    tree = F.col("tree")

    def g(i):
        return F.regexp_extract(t, SPLIT_RE, i)

    def lg(i):
        return F.regexp_extract(t, LEAF_RE, i)

    def ref(c):
        return F.when(c != "", F.concat_ws("-", tree.cast("string"), c))

    node = F.when(is_leaf, lg(2)).otherwise(g(2)).try_cast("int")
    # only node lines: a linear model's bias and weight text is not a tree
    return d.where(is_leaf | t.rlike(SPLIT_RE)).select(
        "model_id", tree.alias("Tree"), node.alias("Node"),
        F.concat_ws("-", tree.cast("string"), node.cast("string")).alias("ID"),
        F.when(is_leaf, F.lit("Leaf")).otherwise(g(3)).alias("Feature"),
        F.when(~is_leaf & (g(4) != ""), g(4).try_cast("double")).alias("Split"),
        F.when(~is_leaf, ref(g(5))).alias("Yes"),
        F.when(~is_leaf, ref(g(6))).alias("No"),
        F.when(~is_leaf, ref(g(7))).alias("Missing"),
        F.when(is_leaf, lg(3).try_cast("double")).otherwise(F.when(g(8) != "", g(8).try_cast("double"))).alias("Gain"),
        F.when(is_leaf, F.when(lg(4) != "", lg(4).try_cast("double")))
        .otherwise(F.when(g(9) != "", g(9).try_cast("double"))).alias("Cover"),
        F.length(F.when(is_leaf, lg(1)).otherwise(g(1))).alias("depth"),
        "pos", "with_stats")


def tree_models(models: DataFrame) -> DataFrame:
    return models.where(F.col("booster").isin(*TREE_BOOSTERS))


def trees_to_table(dumps: DataFrame, models: DataFrame) -> DataFrame:
    """Node table of every gbtree and dart model."""
    keep = tree_models(models).select("model_id")
    return parse_nodes(dumps).join(keep, "model_id", "left_semi").select(*NODE_COLUMNS)


def fmt9(v: float) -> str:
    """Nine significant digits, trailing zeros trimmed (C's %.9g)."""
    return "%.9g" % v


def render_tree(nodes: pd.DataFrame, with_stats: bool) -> str:
    """Depth-first text of one tree from its node rows."""
    by_id = {int(r.Node): r for r in nodes.itertuples(index=False)}

    def child(ref):
        return int(str(ref).rsplit("-", 1)[1])

    out = []

    def walk(nid, depth):
        r = by_id[nid]
        pad = "\t" * depth
        if r.Feature == "Leaf":
            s = f"{pad}{nid}:leaf={fmt9(r.Gain)}"
            if with_stats and r.Cover == r.Cover and r.Cover is not None:
                s += f",cover={fmt9(r.Cover)}"
            out.append(s)
            return
        cond = f"[{r.Feature}<{fmt9(r.Split)}]" if r.Split == r.Split and r.Split is not None else f"[{r.Feature}]"
        s = f"{pad}{nid}:{cond} yes={child(r.Yes)},no={child(r.No)}"
        if r.Missing is not None and r.Missing == r.Missing:
            s += f",missing={child(r.Missing)}"
        if with_stats:
            if r.Gain is not None and r.Gain == r.Gain:
                s += f",gain={fmt9(r.Gain)}"
            if r.Cover is not None and r.Cover == r.Cover:
                s += f",cover={fmt9(r.Cover)}"
        out.append(s)
        for c in sorted({child(r.Yes), child(r.No)}):
            walk(c, depth + 1)

    walk(min(by_id), 0)
    return "\n".join(out) + "\n"


RENDER_SCHEMA = T.StructType([T.StructField("model_id", T.LongType()), T.StructField("tree", T.IntegerType()),
                              T.StructField("dump", T.StringType())])


def render_dumps(nodes: DataFrame, stats: DataFrame) -> DataFrame:
    """One dump text per (model_id, tree); ``stats`` holds (model_id, tree, with_stats)."""
    table = nodes.join(stats.withColumnRenamed("tree", "Tree"), ["model_id", "Tree"])

    def render(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(object).where(pdf.notna(), None)
        trees, texts = [], []
        for tree, part in pdf.groupby("Tree", sort=True):
            trees.append(int(tree))
            texts.append(render_tree(part, bool(part["with_stats"].iloc[0])))
        return pd.DataFrame({"model_id": [int(pdf["model_id"].iloc[0])] * len(trees), "tree": trees, "dump": texts})

    # one group is one model: its size is bounded by the model, not by the data
    return table.groupBy("model_id").applyInPandas(render, RENDER_SCHEMA)
