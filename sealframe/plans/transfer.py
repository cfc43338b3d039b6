"""Moving data in and out of sealed form: upload, download, CSV export, in-session sealing.

``upload`` seals every listed dataset at its destination: CSV datasets become
sealed tables (one per dataset, under its owner's key, refused records sealed
into a quarantine with their reason), LibSVM datasets become sealed line files.
``download`` opens sealed tables and writes each as headerless CSV text to
``<dst>/<name>.dec``.  The catalogue of datasets is small and fixed; the number
of Spark jobs grows with it, never with the data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.csvtext import csv_line
from sealframe.functions.keyring import Keyring
from sealframe.operators.numbering import number_lines
from sealframe.operators.typed import checked_records, parse_schema_line, typed_columns
from sealframe.plans.ingest import QUARANTINE_COLUMNS
from sealframe.sources.libsvm import BLANK
from sealframe.sources.sealed_lines import seal_lines
from sealframe.sources.sealed_table import SessionTable, open_sealed_table, write_sealed
from sealframe.sources.tables import list_dirs, rename_path, table
from sealframe.workspace import new_run_dir

REPORT_SCHEMA = "dataset string, status string, rows bigint, rejected bigint"
WORDCOUNT_SCHEMA = "word:string,count:integer"
# sealed writes of one upload submitted at once
PARALLEL_WRITES = 6


def _join(base: str, rel: str) -> str:
    return f"{base.rstrip('/')}/{rel.lstrip('/')}"


def svm_dataset_of(owner: F.Column) -> F.Column:
    """LibSVM lines of an owner belong to dataset ``train_<owner>``; unlisted owners' to ``orphan_lines``."""
    return F.when(owner == "unknown_99", F.lit("orphan_lines")).otherwise(F.concat(F.lit("train_"), owner))


def upload(spark: SparkSession, specs: DataFrame, owners: DataFrame, csv_lines: DataFrame,
           svm_lines: DataFrame | None, base: str, svm_dataset: F.Column | None = None) -> DataFrame:
    """Seal every dataset of ``specs`` under ``base/<dst_path>``; report per dataset.

    Sealed tables and sealed line files replace what an earlier upload wrote at
    their destination (Spark's overwrite mode).  Line files name the dataset as
    their owner, so they open with a keyring of the datasets' keys.

    Datasets whose owner has no usable key get status ``no_key`` and nothing is
    written for them.  ``svm_dataset`` names the dataset of each LibSVM line
    from its ``owner`` column.
    """
    ring = Keyring(owners)
    catalogue = specs.select("dataset", "owner", "enc_format", "schema_line", "dst_path").collect()
    keyed = set(ring.owners())
    usable = [r for r in catalogue if r["owner"] in keyed]
    dring = ring.renamed({r["dataset"]: r["owner"] for r in usable})
    counts: dict[str, tuple[int, int]] = {}

    sql = [r for r in usable if r["enc_format"] == "sql"]
    if sql:
        names = [r["dataset"] for r in sql]
        checked = checked_records(csv_lines, specs.where(F.col("dataset").isin(names))).persist(
            StorageLevel.MEMORY_AND_DISK)
        def seal_one(r):
            pairs = parse_schema_line(r["schema_line"])
            rows = checked.where(F.col("ok") & (F.col("dataset") == r["dataset"])).select(*typed_columns(pairs))
            write_sealed(rows, dring, _join(base, r["dst_path"]), owner=r["dataset"])

        def seal_rejects(_):
            write_sealed(checked.where(~F.col("ok")).select(*QUARANTINE_COLUMNS), dring, _join(base, "quarantine"),
                         owner_col="dataset")

        dring.owners()
        # independent writes of one catalogue: submitted side by side so small ones share the cluster
        # a dataset without a schema line gets no table: its records are all refused
        typed = [r for r in sql if r["schema_line"] is not None]
        tasks = [(seal_one, r) for r in sorted(typed, key=lambda x: x["dataset"])] + [(seal_rejects, None)]
        with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(tasks))) as pool:
            for f in [pool.submit(fn, arg) for fn, arg in tasks]:
                f.result()
        for c in (checked.groupBy("dataset").agg(F.sum(F.col("ok").cast("bigint")).alias("rows"),
                                                 F.sum((~F.col("ok")).cast("bigint")).alias("rejected"))
                  .collect()):
            counts[c["dataset"]] = (int(c["rows"]), int(c["rejected"]))
        checked.unpersist()

    xgb = [r for r in usable if r["enc_format"] == "xgb"]
    if xgb:
        names = [r["dataset"] for r in xgb]
        svm_dataset = svm_dataset_of(F.col("owner")) if svm_dataset is None else svm_dataset
        lines = svm_lines.withColumn("dataset", svm_dataset).where(F.col("dataset").isin(names))
        numbered = number_lines(lines, blank=BLANK, keep=["line", "dataset"]).persist(StorageLevel.MEMORY_AND_DISK)
        for c in numbered.groupBy("dataset").count().collect():
            counts[c["dataset"]] = (int(c["count"]), 0)

        def seal_file(r):
            seal_lines(numbered.where(F.col("dataset") == r["dataset"]), dring, _join(base, r["dst_path"]),
                       owner_col="dataset")

        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            list(pool.map(seal_file, xgb))
        numbered.unpersist()

    out = []
    for r in catalogue:
        if r["owner"] not in keyed:
            out.append((r["dataset"], "no_key", None, None))
        else:
            rows, rejected = counts.get(r["dataset"], (0, 0))
            out.append((r["dataset"], "ok", rows, rejected))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def table_csv(df: DataFrame, data_cols: list[str]) -> F.Column:
    """Headerless CSV text of the named columns of an opened sealed table."""
    return csv_line(df.select(*[F.col(f"`{c}`") for c in data_cols]).schema, data_cols)


def write_dec(result: DataFrame, out: str) -> None:
    """Write (dataset, line_no, line) as one text file set per dataset at ``out/<dataset>.dec``, in line order."""
    spark = result.sparkSession
    staging = _join(out, "_staging")
    (result.repartitionByRange("dataset", "line_no").sortWithinPartitions("dataset", "line_no")
     .select("dataset", "line").write.mode("overwrite").partitionBy("dataset").text(staging))
    for d in list_dirs(spark, staging):
        if d.startswith("dataset="):
            rename_path(spark, _join(staging, d), _join(out, f"{d[len('dataset='):]}.dec"))


def download(spark: SparkSession, ring: Keyring, sealed: dict[str, str], out: str | None = None) -> DataFrame:
    """Open sealed tables (name prefix -> path, one sub-table per owner) to CSV lines.

    Output: dataset ``<prefix>_<owner>``, line_no (1-based, stored order), line.
    With ``out``, each dataset is also written to ``out/<dataset>.dec``.
    """
    frames = []
    for prefix, path in sealed.items():
        df = open_sealed_table(spark, ring, path, with_owner=True, with_position=True, drop_padding=False)
        data_cols = [c for c in df.columns if c not in ("_pos", "_owner")]
        frames.append(df.select(F.concat(F.lit(f"{prefix}_"), F.col("_owner")).alias("dataset"),
                                F.col("_pos").alias("line_no"), table_csv(df, data_cols).alias("line")))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    if out is not None:
        write_dec(result, out)
    return result


# ---------------------------------------------------------------- queries

def upload_job(spark: SparkSession, root: str) -> DataFrame:
    """Seal every listed dataset from its raw lines at its destination; rows kept and rejected."""
    return upload(spark, table(spark, root, "dataset_specs"), table(spark, root, "owners"),
                  table(spark, root, "csv_lines"), table(spark, root, "svm_lines"), new_run_dir(spark, "upload"))


def bulk_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every sql dataset with a usable owner key sealed at its destination; rows accepted and rejected."""
    specs = table(spark, root, "dataset_specs").where(F.col("enc_format") == "sql")
    base = new_run_dir(spark, "bulk_ingest")
    report = upload(spark, specs, table(spark, root, "owners"), table(spark, root, "csv_lines"), None, base)
    report.where(F.col("status") != "ok").select("dataset", "status").write.parquet(f"{base}/refused")
    return report.where(F.col("status") == "ok").select("dataset", "rows", "rejected")


def export_datasets(spark: SparkSession, specs: DataFrame, owners: DataFrame, base: str, out: str) -> DataFrame:
    """Open what ``upload`` sealed under ``base`` and write each dataset to ``<out>/<dataset>.dec``: dataset, rows."""
    ring = Keyring(owners)
    keyed = set(ring.owners())
    found = [r for r in specs.select("dataset", "owner", "schema_line", "dst_path").collect() if r["owner"] in keyed]
    dring = ring.renamed({r["dataset"]: r["owner"] for r in found})
    dring.owners()

    def lines(r) -> DataFrame:
        df = open_sealed_table(spark, dring, _join(base, r["dst_path"]), owners=[r["dataset"]], with_position=True)
        return df.select(F.lit(r["dataset"]).alias("dataset"), F.col("_pos").alias("line_no"),
                         table_csv(df, [c for c in df.columns if c != "_pos"]).alias("line"))

    tables = [r for r in found if r["schema_line"] is not None]  # others have no table: all their records were refused
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        frames = list(pool.map(lines, tables))
    names = spark.createDataFrame([(r["dataset"],) for r in found], "dataset string")
    if not frames:
        return names.withColumn("rows", F.lit(0).cast("bigint"))
    result = reduce(DataFrame.unionByName, frames)
    write_dec(result, out)
    # records are counted before they become text, where one may take several lines
    return names.join(result.groupBy("dataset").count(), "dataset", "left").select(
        "dataset", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))


def bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Every sealed sql dataset decrypted to ``<name>.dec`` CSV; records written per dataset."""
    specs, owners = table(spark, root, "dataset_specs").where(F.col("enc_format") == "sql"), table(spark, root, "owners")
    run = new_run_dir(spark, "bulk_export")
    upload(spark, specs, owners, table(spark, root, "csv_lines"), None, f"{run}/sealed")
    return export_datasets(spark, specs, owners, f"{run}/sealed", f"{run}/out")


def download_job(spark: SparkSession, root: str) -> DataFrame:
    """accounts and patients sealed per keyed owner, then decrypted to ``<table>_<owner>.dec`` CSV."""
    run = new_run_dir(spark, "download")
    ring = Keyring(table(spark, root, "owners"))
    keyed = ring.owners()
    sealed = {}
    for name in ("accounts", "patients"):
        rows = table(spark, root, name).where(F.col("owner").isin(keyed))
        write_sealed(rows, ring, f"{run}/{name}", owner_col="owner")
        sealed[name] = f"{run}/{name}"
    return download(spark, ring, sealed, f"{run}/out")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """accounts sealed as one table, opened and rendered as headerless CSV in sealed order."""
    run = new_run_dir(spark, "csv_export")
    ring = Keyring.generated(spark, ["holder"])
    write_sealed(table(spark, root, "accounts"), ring, run, owner="holder")
    df = open_sealed_table(spark, ring, run, with_position=True)
    data_cols = [c for c in df.columns if c != "_pos"]
    return df.select(F.col("_pos").alias("line_no"), table_csv(df, data_cols).alias("line"))


def sealed_dataframe(spark: SparkSession, root: str) -> DataFrame:
    """Word counts parsed in session, sealed and unsealed there without files, filtered to count > 3."""
    specs = (table(spark, root, "dataset_specs").where((F.col("shape") == "wordcount") & (F.col("enc_format") == "sql"))
             .withColumn("schema_line", F.lit(WORDCOUNT_SCHEMA)))
    checked = checked_records(table(spark, root, "csv_lines"), specs)
    words = checked.where("ok").select("dataset", *typed_columns(parse_schema_line(WORDCOUNT_SCHEMA)))
    opened = SessionTable(words, Keyring.generated(spark, ["session"]), "session").open()
    return opened.where(F.col("count") > 3).select("dataset", "word", "count")

