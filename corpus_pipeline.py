"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes (spark, docs, folder of tables) and works on all documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.llm import decontamination, line_dedup, packing, quality, queries, simhash
from sealframe.llm.common import saved
from sealframe.sources.tables import table


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scorers = quality.train(docs, queries.reviews(spark, sf_dir))
    rows = docs.select("text", F.struct("*").alias("row"))  # columns may be called like the classifier's own
    return quality.classify(rows, scorers).where("keep").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that consisted of repeats alone goes, empty ones stay."""
    done = line_dedup.dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = done.where("lines_removed = 0 OR text RLIKE '\\\\S'")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint").alias("n_chars")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.keep_one(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_json()))


STAGES = [
    ("quality classifier", drop_unfit),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
