"""Column names that helper columns could clash with, repeated ids, and empty training tables."""
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sealframe.llm import language_id, line_dedup, quality, resharding, simhash

NAMES = ["_id", "_hash", "_kept", "_row", "_new", "_old", "_block", "_first", "_order", "_to", "_score", "damaged", "abusive", "keep", "row"]
TEXT = "the quiet river runs past the old mill and the green garden\nsecond line of text that everyone can read today"


@pytest.fixture()
def docs(spark):
    rows = spark.createDataFrame([(1, TEXT), (2, TEXT + " again"), (2, "another text under the same id"), (3, None), (None, "no id")],
                                 "doc_id bigint, text string")
    return rows.select("*", F.lit(0).alias("shard0"), *[F.concat(F.lit(n + " "), F.coalesce("doc_id", F.lit(0))).alias(n) for n in NAMES])


def own_columns(rows, names=NAMES):
    return all(r[n] == f"{n} {r.doc_id or 0}" for r in rows.collect() for n in names)


def test_input_columns_come_back_untouched(spark, docs):
    scorers = quality.train(docs)
    kept = [n for n in NAMES if n not in ("damaged", "abusive", "keep")]  # documented to be replaced
    for done, names in ((line_dedup.dedup_lines(docs), NAMES), (simhash.keep_one(docs), NAMES),
                        (resharding.reshard(docs, "shard0", 3), NAMES), (quality.classify(docs, scorers), kept)):
        assert done.count() >= 4 and own_columns(done, names)


def test_pipeline_stages_keep_columns(spark, docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.queries, "reviews", lambda *_: None)
    docs = docs.select("*", F.length("text").cast("bigint").alias("n_chars"))
    for stage in (corpus_pipeline.drop_unfit, corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        done = stage(spark, docs, "")
        assert done.columns == docs.columns and done.count() and own_columns(done)


def test_no_languages_without_training_texts(spark):
    model = language_id.train_text_model(spark.createDataFrame([], "lang string, text string"))
    pages = spark.createDataFrame([(1, "http://a.example.de/", "<html lang=de>text</html>"), (None, None, None)],
                                  "page_id bigint, url string, html string")
    got = language_id.identify(pages, model).collect()
    assert sorted([(r.page_id or 0, r.lang, r.probability, r.declared) for r in got]) == [(0, None, None, None), (1, None, None, "de")]
