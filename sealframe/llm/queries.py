"""The training-data operators applied to whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.llm import (bpe, decontamination, fill_middle, language_id, licenses, line_dedup, nearest, packing, quality,
                           resharding, simhash, tiered_packing, token_alignment)
from sealframe.sources.tables import table

TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
OLD_SHARDS = 6


def tokenizer_json(folder: str | None = None) -> str:
    """The tokeniser's file as text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with text models from all documents of known language."""
    model = language_id.train_text_model(table(spark, sf_dir, "documents"))
    return language_id.identify(table(spark, sf_dir, "pages"), model)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(table(spark, sf_dir, "documents"), tokenizer_json()))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines that an earlier document or line already has."""
    return line_dedup.dedup_lines(table(spark, sf_dir, "documents")).select("doc_id", "text", "lines_removed")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return licenses.find_licenses(table(spark, sf_dir, "documents"), licenses.known_licenses(spark))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents sharded by source, moved into eight shards of equal bytes."""
    docs = table(spark, sf_dir, "documents").withColumn("old_shard", F.pmod(F.xxhash64("source"), F.lit(OLD_SHARDS)))
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    placed = resharding.reshard(docs, "old_shard", SHARDS, columns=["doc_id", crc, "old_shard"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Human labels as reviews: damaged if of low quality, abusive if toxic."""
    return table(spark, sf_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("damaged"), F.col("toxic").alias("abusive"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probabilities of being damaged or abusive, and whether it is kept."""
    docs = table(spark, sf_dir, "documents")
    return quality.classify(docs, quality.train(docs, reviews(spark, sf_dir))).select("doc_id", "damaged", "abusive", "keep")


def fill_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, as digests."""
    return fill_middle.fill_middle_digests(table(spark, sf_dir, "documents"))


def tiered_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 512, 1,024 and 2,048 tokens."""
    return tiered_packing.pack_tiers(table(spark, sf_dir, "documents"), bpe.vocabulary("byte_bpe_50k.tiktoken"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenisers correspond in all documents."""
    files = map(bpe.vocabulary, ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.alignment_scores(table(spark, sf_dir, "documents"), *files)
