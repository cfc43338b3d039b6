"""Model jobs: sparse matrices from sealed LibSVM lines, tree tables, scoring and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sealframe.functions.crypto import seal
from sealframe.functions.keyring import Keyring
from sealframe.operators import explain
from sealframe.operators.evaluation import evaluate
from sealframe.operators.feature_names import check_data
from sealframe.operators.importance import importance, refuse_linear, split_value_histogram as _histogram
from sealframe.operators.numbering import running_totals
from sealframe.operators.scoring import model_from_rows, with_leaves, with_margin
from sealframe.operators.trees import NODE_COLUMNS, TREE_BOOSTERS, parse_nodes, render_dumps, tree_rows
from sealframe.sources.libsvm import MATRIX_COLUMNS, libsvm_matrix, parse_libsvm
from sealframe.sources.sealed_lines import open_lines, seal_lines
from sealframe.sources.sealed_table import open_sealed_table, write_sealed
from sealframe.sources.tables import table
from sealframe.operators.numbering import number_lines
from sealframe.workspace import new_run_dir

KEYS = ["owner", "file_name", "row_no"]
CLINICAL = ["age", "bmi", "glucose", "insulin", "homa", "leptin", "adiponectin", "resistin", "mcp_1"]


# ---------------------------------------------------------------- matrices

def sealed_matrix(spark: SparkSession, root: str, ring: Keyring, run: str, owners: list[str] | None = None,
                  accepted_only: bool = True) -> DataFrame:
    """svm_lines of keyed owners sealed line by line under each owner's key, opened and parsed.

    Requested owners without a usable key are refused.
    """
    lines = table(spark, root, "svm_lines")
    if owners is None:
        owners = ring.owners()
    else:
        ring.require(owners)
    lines = lines.where(F.col("owner").isin(owners))
    seal_lines(number_lines(lines, blank=r"^[ \t]*$", keep=["line", "owner"]), ring, run)
    opened = open_lines(spark, ring, run).withColumnRenamed("idx", "row_no")
    parsed = parse_libsvm(opened)
    return parsed.where("ok").select(*MATRIX_COLUMNS) if accepted_only else parsed


def feature_matrix_scan(spark: SparkSession, root: str) -> DataFrame:
    """Sealed LibSVM lines of keyed owners opened as labelled sparse rows."""
    ring = Keyring(table(spark, root, "owners"))
    run = new_run_dir(spark, "matrix_scan")
    rows = sealed_matrix(spark, root, ring, f"{run}/lines", accepted_only=False)
    (rows.groupBy("owner", "file_name").agg(F.count_if(~F.col("ok")).alias("rejected"))  # counts only, no lines
     .write.parquet(f"{run}/rejected"))
    return rows.where("ok").select(*MATRIX_COLUMNS)


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns per owner, and for all owners together (owner NULL)."""
    m = libsvm_matrix(table(spark, root, "svm_lines"))
    top = F.coalesce(F.array_max(F.map_keys("features")), F.lit(-1))
    per = m.groupBy("owner").agg(F.count(F.lit(1)).alias("rows"), F.max(top).alias("_mx"))
    return (per.rollup("owner").agg(F.sum("rows").alias("rows"), F.max("_mx").alias("_mx"))
            .where(F.col("owner").isNotNull() | (F.grouping_id() == 1))
            .select("owner", F.col("rows").cast("bigint").alias("rows"),
                    (F.greatest(F.col("_mx"), F.lit(-1)) + 1).cast("bigint").alias("cols")))


def multi_owner_union(spark: SparkSession, root: str) -> DataFrame:
    """One matrix from every keyed owner's sealed lines, numbered globally in owner name order."""
    ring = Keyring(table(spark, root, "owners"))
    m = sealed_matrix(spark, root, ring, new_run_dir(spark, "union"))
    ranked = running_totals(m, ["owner", "file_name"], "row_no", sums={"_r": F.lit(1).cast("bigint")})
    per_file = ranked.groupBy("owner", "file_name").agg(F.max("_r").alias("_n"))
    # one row per file: a small table ordered globally by (owner, file)
    w = Window.orderBy("owner", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    offs = per_file.select("owner", "file_name", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (ranked.join(offs, ["owner", "file_name"])
            .select("owner", "file_name", "row_no", (F.col("_off") + F.col("_r")).cast("bigint").alias("global_row"),
                    "label", "features"))


def check_feature_names(names: list[str], width: int) -> None:
    """Names must be unique, match the width and contain none of [, ] or <."""
    if len(names) != width:
        raise ValueError(f"{len(names)} feature names for {width} features")
    if len(set(names)) != len(names):
        raise ValueError("feature names must be unique")
    bad = [n for n in names if any(c in n for c in "[]<")]
    if bad:
        raise ValueError(f"feature names may not contain [, ] or <: {bad}")


def mapped_names(feature_map: DataFrame, width: int) -> tuple[list[str], list[str]]:
    """Names and types of ``width`` features by index from one model's map, which must name each once."""
    rows = feature_map.select("feat_index", "name", "ftype").distinct().orderBy("feat_index").limit(width + 1).collect()
    if [r["feat_index"] for r in rows] != list(range(width)):
        raise ValueError(f"the feature map does not name each of {width} features once")
    check_feature_names([r["name"] for r in rows], width)
    return [r["name"] for r in rows], [r["ftype"] for r in rows]


def assemble_features(df: DataFrame, columns: list[str], label: F.Column, feature_map: DataFrame | None = None) -> DataFrame:
    """Columns to (label, features map<int,float>) with NULL values absent; names and types in metadata.

    Features are called like their columns unless ``feature_map`` gives them other names and types.
    """
    names, types = mapped_names(feature_map, len(columns)) if feature_map is not None else (columns, ["q"] * len(columns))
    check_feature_names(names, len(columns))
    entries = F.map_from_arrays(F.array(*[F.lit(i) for i in range(len(columns))]),
                                F.array(*[F.col(c).cast("float") for c in columns]))
    meta = {"feature_names": names, "feature_types": types}
    return df.select("*", label.cast("float").alias("label"),
                     F.map_filter(entries, lambda k, v: v.isNotNull()).alias("features", metadata=meta))


def feature_matrix_assemble(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """patients' clinical columns as a named sparse matrix, label classification - 1.

    With ``model_id`` the features take the names of that model's feature map, which is checked first.
    """
    pat = table(spark, root, "patients")
    names = None if model_id is None else table(spark, root, "feature_maps").where(F.col("model_id") == model_id)
    m = assemble_features(pat, CLINICAL, F.col("classification") - 1, names)
    return m.select("patient_id", "label", "features")


# ---------------------------------------------------------------- trees

def _nodes(spark: SparkSession, root: str, model_ids: list[int] | None = None) -> DataFrame:
    """Node table of the given models, or of all tree models; asking for a linear model is an error."""
    models = table(spark, root, "models")
    if model_ids is not None:
        refuse_linear(models, model_ids)
        models = models.where(F.col("model_id").isin(model_ids))
    models = models.where(F.col("booster").isin(*TREE_BOOSTERS)).select("model_id")
    return parse_nodes(table(spark, root, "tree_dumps")).join(models, "model_id", "left_semi")


def trees_to_table(spark: SparkSession, root: str, model_ids: list[int] | None = None) -> DataFrame:
    """One row per node of every gbtree and dart model's dumps."""
    return _nodes(spark, root, model_ids).select(*NODE_COLUMNS)


def model_dump(spark: SparkSession, root: str, sealed_for: str | None = None) -> DataFrame:
    """Each tree rendered back to text from the node table.

    With ``sealed_for``, the text of every tree is encrypted under that member's key (``dump`` is then
    binary, bound to its model and tree).
    """
    stats = tree_rows(table(spark, root, "tree_dumps")).select("model_id", "tree", "with_stats")
    dumps = render_dumps(_nodes(spark, root).select(*NODE_COLUMNS), stats)
    if sealed_for is None:
        return dumps
    ring = Keyring(table(spark, root, "owners"))
    ring.require([sealed_for])
    place = F.concat_ws(":", F.lit("dump"), "model_id", "tree")
    return ring.attach(dumps, F.lit(sealed_for)).withColumn("dump", seal(F.col("dump"), F.col("_key"), place)).drop("_key")


def inspect_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Per model and feature: split count, mean and total gain and cover."""
    return importance(_nodes(spark, root)).select("model_id", "feature", "weight", "gain", "total_gain",
                                                   "cover", "total_cover")


def importance_weight(spark: SparkSession, root: str, model_ids: list[int] | None = None) -> DataFrame:
    """Splits per feature of the given models, or of all tree models."""
    return importance(_nodes(spark, root, model_ids)).select("model_id", "feature", "weight")


def _with_stats(spark, root):
    return _nodes(spark, root).where("with_stats")


def importance_gain(spark: SparkSession, root: str) -> DataFrame:
    return importance(_with_stats(spark, root)).select("model_id", "feature", "gain", "total_gain")


def importance_cover(spark: SparkSession, root: str) -> DataFrame:
    return importance(_with_stats(spark, root)).select("model_id", "feature", "cover", "total_cover")


def split_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(_nodes(spark, root))


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    """Per model with a feature map: valid, and the first issue of duplicate, bad_char, missing_index."""
    fm = table(spark, root, "feature_maps").dropDuplicates(["model_id", "feat_index"])
    models = table(spark, root, "models").select("model_id", "num_feature")
    d = fm.join(models, "model_id", "left")
    in_range = (F.col("feat_index") >= 0) & (F.col("feat_index") < F.col("num_feature"))
    agg = d.groupBy("model_id").agg(
        (F.count("name") > F.count_distinct("name")).alias("dup"),
        F.max(F.col("name").rlike(r"[\[\]<]")).alias("bad"),
        (F.count_distinct(F.when(in_range, F.col("feat_index"))) < F.max("num_feature")).alias("gap"))
    issue = (F.when(F.col("dup"), F.lit("duplicate")).when(F.col("bad"), F.lit("bad_char"))
             .when(F.coalesce(F.col("gap"), F.lit(True)), F.lit("missing_index")))
    return agg.select("model_id", issue.isNull().alias("valid"), issue.alias("issue"))


def feature_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Each model with a feature map beside the one made just before it: would it take that one's data?

    Missing are names that the model expects and the data lack, unexpected those it does not know.
    """
    entries = table(spark, root, "feature_maps").dropDuplicates(["model_id", "feat_index"])
    ordered = F.array_sort(F.collect_list(F.struct("feat_index", "name")))
    names = entries.groupBy("model_id").agg(F.transform(ordered, lambda e: e["name"]).alias("names"))
    place = F.struct("created_at", "model_id")
    models = table(spark, root, "models").join(names, "model_id").select(
        "model_id", "names", place.alias("place"), F.to_date("created_at").alias("day"))
    # the model before is one of the same day or the last of an earlier day, so no window holds all models
    days = models.groupBy("day").agg(F.max("place").alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("earlier"))
    before = F.coalesce(F.lag("place").over(Window.partitionBy("day").orderBy("place")), "earlier")["model_id"]
    pairs = models.join(days, "day").select("model_id", "names", before.alias("data_model_id")).where("data_model_id IS NOT NULL")
    both = pairs.join(names.select(F.col("model_id").alias("data_model_id"), F.col("names").alias("data")), "data_model_id")
    return both.select("model_id", "data_model_id", (F.col("names") == F.col("data")).alias("accepted"),
                       F.array_sort(F.array_except("names", "data")).alias("missing"),
                       F.array_sort(F.array_except("data", "names")).alias("unexpected"))


# ---------------------------------------------------------------- scoring

def scoring_model_id(spark: SparkSession, root: str) -> int:
    """Smallest gbtree binary:logistic model without a feature map whose dumps all have statistics."""
    models = table(spark, root, "models").where((F.col("booster") == "gbtree")
                                                & (F.col("objective") == "binary:logistic"))
    mapped = table(spark, root, "feature_maps").select("model_id").distinct()
    stats = tree_rows(table(spark, root, "tree_dumps")).groupBy("model_id").agg(F.min("with_stats").alias("s"))
    row = (models.join(mapped, "model_id", "left_anti").join(stats.where("s"), "model_id")
           .agg(F.min("model_id")).collect()[0][0])
    if row is None:
        raise LookupError("no gbtree binary:logistic model with statistics and no feature map")
    return int(row)


def load_model(spark: SparkSession, root: str, model_id: int):
    info = table(spark, root, "models").where(F.col("model_id") == model_id).collect()[0]
    nodes = parse_nodes(table(spark, root, "tree_dumps").where(F.col("model_id") == model_id)).collect()
    return model_from_rows(nodes, int(info["num_feature"]))


def _scored(spark, root, limit: int = 0):
    model = load_model(spark, root, scoring_model_id(spark, root)).limited(limit)
    rows = libsvm_matrix(table(spark, root, "svm_lines"))
    return model, rows


def predict_margin(spark: SparkSession, root: str) -> DataFrame:
    model, rows = _scored(spark, root)
    return with_margin(rows.select(*KEYS, "features"), model, "margin").select(*KEYS, "margin")


def predict(spark: SparkSession, root: str) -> DataFrame:
    model, rows = _scored(spark, root)
    return with_margin(rows.select(*KEYS, "features"), model, "prediction", True).select(*KEYS, "prediction")


def predict_tree_limit(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    model, rows = _scored(spark, root, limit=k)
    return with_margin(rows.select(*KEYS, "features"), model, "prediction", True).select(*KEYS, "prediction")


def predict_leaf(spark: SparkSession, root: str) -> DataFrame:
    model, rows = _scored(spark, root)
    return with_leaves(rows.select(*KEYS, "features"), model).select(*KEYS, "leaves")


CONTRIB_SCHEMA = "owner string, file_name string, row_no bigint, contribs array<float>"
INTERACTION_SCHEMA = "owner string, file_name string, row_no bigint, i int, j int, value float"


def _explained(spark, root, method):
    model, rows = _scored(spark, root)
    check_data(rows, model.feature_names)
    weights = [model.tree_weight(i) for i in range(len(model.trees))]
    return rows.select(*KEYS, "features").mapInArrow(
        explain.contribs_fn(model.trees, weights, model.num_feature, method), CONTRIB_SCHEMA)


def predict_contribs(spark: SparkSession, root: str) -> DataFrame:
    return _explained(spark, root, "shap")


def predict_contribs_deep(spark: SparkSession, root: str, num_feature: int = 127) -> DataFrame:
    """SHAP contributions of the one model whose trees are deep."""
    dumps = table(spark, root, "deep_trees").select(F.lit(0).cast("bigint").alias("model_id"), "tree",
                                                    F.lit(True).alias("with_stats"), "dump")
    model = model_from_rows(parse_nodes(dumps).collect(), num_feature)
    return libsvm_matrix(table(spark, root, "svm_lines")).select(*KEYS, "features").mapInArrow(
        explain.contribs_fn(model.trees, [1.0] * len(model.trees), num_feature, "shap"), CONTRIB_SCHEMA)


def predict_approx_contribs(spark: SparkSession, root: str) -> DataFrame:
    return _explained(spark, root, "approx")


def predict_interactions(spark: SparkSession, root: str) -> DataFrame:
    model, rows = _scored(spark, root)
    check_data(rows, model.feature_names)
    weights = [model.tree_weight(i) for i in range(len(model.trees))]
    return rows.select(*KEYS, "features").mapInArrow(
        explain.interactions_fn(model.trees, weights, model.num_feature), INTERACTION_SCHEMA)


def _sealed_scores(spark, root, name):
    ring = Keyring(table(spark, root, "owners"))
    run = new_run_dir(spark, name)
    model = load_model(spark, root, scoring_model_id(spark, root))
    rows = sealed_matrix(spark, root, ring, f"{run}/lines")
    preds = with_margin(rows.select(*KEYS, "features"), model, "prediction", True).select(*KEYS, "prediction")
    write_sealed(preds, ring, f"{run}/predictions", owner_col="owner")
    return open_sealed_table(spark, ring, f"{run}/predictions").select(*KEYS, "prediction")


def score_job(spark: SparkSession, root: str) -> DataFrame:
    """Every owner's sealed LibSVM rows scored with the fixed model; predictions sealed for one caller."""
    run = new_run_dir(spark, "score_job")
    owners = [r[0] for r in table(spark, root, "svm_lines").select("owner").distinct().collect()]
    ring, caller = Keyring.generated(spark, owners), Keyring.generated(spark, ["caller"])
    model = load_model(spark, root, scoring_model_id(spark, root))
    rows = sealed_matrix(spark, root, ring, f"{run}/lines")
    preds = with_margin(rows.select(*KEYS, "features"), model, "prediction", True).select(*KEYS, "prediction")
    write_sealed(preds, caller, f"{run}/predictions", owner="caller")
    return open_sealed_table(spark, caller, f"{run}/predictions")


def sealed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions sealed under each row owner's key and opened by that owner."""
    return _sealed_scores(spark, root, "sealed_predictions")


def evaluate_model_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored model ranks and predicts each owner's lines, and all lines together (owner null)."""
    model, rows = _scored(spark, root)
    return evaluate(with_margin(rows.select("owner", "label", "features"), model, "margin"), "owner")


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Every tree model saved sealed with parameters and names, reloaded, and scored against the original."""
    from sealframe.operators.model_store import compare_scores, load_models, model_meta, save_models
    from sealframe.operators.trees import tree_models

    models = tree_models(table(spark, root, "models"))
    nodes = (parse_nodes(table(spark, root, "tree_dumps")).join(models.select("model_id"), "model_id", "left_semi")
             .select(*NODE_COLUMNS))
    meta = model_meta(models, table(spark, root, "feature_maps"))
    ring = Keyring.generated(spark, ["model_owner"])
    run = new_run_dir(spark, "model_save_load")
    save_models(nodes, meta, ring, "model_owner", run)
    nodes_back, meta_back = load_models(spark, ring, run)
    scored = compare_scores(libsvm_matrix(table(spark, root, "svm_lines")), nodes, meta, nodes_back, meta_back)
    trees = nodes_back.groupBy("model_id").agg(F.count_distinct("Tree").cast("int").alias("trees"))
    names = (meta.select("model_id", F.col("feature_names").alias("_a"))
             .join(meta_back.select("model_id", F.col("feature_names").alias("_b")), "model_id", "full"))
    return (meta_back.select("model_id")
            .join(trees, "model_id", "left").join(scored, "model_id", "left").join(names, "model_id", "left")
            .select("model_id", F.coalesce("trees", F.lit(0)).alias("trees"),
                    F.coalesce(F.col("rows") == F.col("same"), F.lit(True)).alias("same_predictions"),
                    F.col("_a").eqNullSafe(F.col("_b")).alias("names_kept")))
