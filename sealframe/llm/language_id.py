"""Language identification of web pages by Bayesian fusion of several kinds of evidence.

The text gives likelihoods under byte trigram models.  The language declared in the markup and the
suffix of the address are weighed by how often they go with each language in the collection, and each
host has a prior that leans on its domain, and the domain on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import saved, slices

BUCKETS = 1 << 14
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript)\b.*?</\1\s*>", re.S | re.I)
TAG = re.compile(r"<[^>]*>")
ENTITY = re.compile(r"&#?\w+;")
DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})\b""", re.I)
HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", re.I)
TEXT_WEIGHT = 0.1  # neighbouring trigrams overlap and repeat, so they count for less than independent ones
PSEUDO = 5.0       # observations that a broader level is worth in a narrower one's counts


def trigrams(text: str) -> np.ndarray:
    """Hashes of the byte trigrams of a text in lower case."""
    raw = np.frombuffer(" ".join(text.lower().split()).encode("utf-8", "replace"), np.uint8).astype(np.int64)
    return (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * 40503 % BUCKETS if len(raw) > 2 else raw[:0]


def train_text_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages in name order and the log-probability of each trigram bucket under each.

    Counts cover all documents with a language; null texts and languages are passed over.  Without any
    such document there are no languages, and pages get none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang and text:
                    total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    total += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])],
                                             names=["lang", "bucket", "n"])

    found = docs.select(lang_col, text_col).mapInArrow(count, "lang string, bucket int, n bigint")
    counts = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most BUCKETS rows a language
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return languages, np.log(table / table.sum(0))


def evidence(pages: DataFrame, model: tuple[list[str], np.ndarray], id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Per page: declared language, host, domain, suffix and the text's log-likelihoods ``t0``, ``t1``, ..."""
    languages, table = model
    names = [f"t{n}" for n in range(len(languages))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            told, logs = [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                html = html or ""
                declared, host = DECLARED.search(html), HOST.match((url or "").strip())
                parts = host[1].lower().strip(".").split(".") if host else []
                told.append((declared and declared[1].lower(), ".".join(parts) or None, ".".join(parts[-2:]) or None,
                             parts[-1] if parts else None))
                seen = np.bincount(trigrams(ENTITY.sub(" ", TAG.sub(" ", HIDDEN.sub(" ", html)))), minlength=BUCKETS)
                used = np.flatnonzero(seen)
                log = TEXT_WEIGHT * (seen[used] @ table[used])
                logs.append(log - (log.max() + np.log(np.exp(log - log.max()).sum())) if languages else log)
            columns = [pa.array(c, pa.string()) for c in zip(*told)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *map(pa.array, np.array(logs).T)],
                                             names=["page_id", "declared", "host", "domain", "suffix", *names])

    schema = ", ".join(["page_id bigint, declared string, host string, domain string, suffix string", *(f"{n} double" for n in names)])
    return pages.select(F.col(id_col).cast("bigint"), url_col, html_col).mapInArrow(read, schema)


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html") -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, ``text_lang``, ``declared`` and ``host`` of every row.

    A page without text, address or declaration is judged by what it has left, in the end by the shares
    of languages among all pages; ties go to the first language by name.  If the model knows no language, all
    are null.  Null ids stay null, repeated
    rows come back as often as they occur, other columns are ignored, an empty table gives an empty one.
    """
    languages = model[0]
    each = range(len(languages))
    if not languages:
        unknown = {"lang": "string", "probability": "double", "text_lang": "string"}
        return evidence(pages, model, id_col, url_col, html_col).select(
            "page_id", *[F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()], "declared", "host")
    seen = saved(evidence(pages, model, id_col, url_col, html_col), "language_evidence")
    shares = [F.sum(F.exp(f"t{n}")) for n in each]

    def level(keys: list[str], prefix: str) -> DataFrame:
        return seen.groupBy(*keys).agg(*[s.alias(f"{prefix}{n}") for n, s in enumerate(shares)])

    def smoothed(prefix: str, above: list[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{n}") for n in each), F.lit(0.0))
        return [(F.col(f"{prefix}{n}") + PSEUDO * above[n]) / (total + PSEUDO) for n in each]

    overall = seen.agg(*[s.alias(f"a{n}") for n, s in enumerate(shares)]).collect()[0]
    everywhere = [(overall[n] or 0.0) + 1.0 for n in each]
    base = [F.lit(x / sum(everywhere)) for x in everywhere]
    # the chain of priors is worked out on one row per host, then joined to the pages once
    hosts = level(["host", "domain"], "h").where("host IS NOT NULL").join(level(["domain"], "d"), "domain")
    prior = smoothed("h", smoothed("d", base))
    hosts = hosts.select("host", *[F.log(p).alias(f"p{n}") for n, p in enumerate(prior)])

    def likelihood(key: str, prefix: str) -> DataFrame:
        # how likely this value is in pages of each language, with one pseudo-page spread by overall shares
        found = level([key], prefix).where(f"{key} IS NOT NULL")
        size = F.lit(sum(everywhere))
        total = sum((F.col(f"{prefix}{n}") for n in each), F.lit(0.0))
        return found.select(key, *[F.log((F.col(f"{prefix}{n}") + total / size) / F.lit(everywhere[n] + 1)).alias(f"{prefix}l{n}") for n in each])

    joined = (seen.join(hosts, "host", "left").join(likelihood("declared", "m"), "declared", "left")
              .join(likelihood("suffix", "u"), "suffix", "left"))
    score = [F.col(f"t{n}") + F.coalesce(f"p{n}", F.log(base[n])) + F.coalesce(f"ml{n}", F.lit(0.0)) + F.coalesce(f"ul{n}", F.lit(0.0))
             for n in each]
    top = lambda values: F.array_max(F.array(*[F.struct(v.alias("v"), F.lit(-n).alias("n")) for n, v in enumerate(values)]))
    name = lambda best: F.element_at(F.array(*map(F.lit, languages)), 1 - best["n"])
    scored = joined.select("page_id", "declared", "host", F.array(*score).alias("score"), top(score).alias("best"),
                           top([F.col(f"t{n}") for n in each]).alias("text"))
    total = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best.v")))
    return scored.select("page_id", name(F.col("best")).alias("lang"), (1 / total).alias("probability"),
                         name(F.col("text")).alias("text_lang"), "declared", "host")
