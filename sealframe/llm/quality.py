"""Rejecting unfit documents with a classifier trained on weak labels.

Overlapping heuristics, and human reviews where there are any, vote on every document.  Expectation
maximisation over the counts of all vote patterns estimates how reliable each heuristic is and gives each
pattern a probability of being unfit.  These probabilities train a linear scorer over hashed features,
which then decides on every document.  Damaged and abusive text are modelled separately.
"""

from __future__ import annotations

import zlib
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import free_prefix

BUCKETS = 1 << 16
STEP = 0.6  # of the scorer's fit, before it shrinks with the slopes met so far
EDGES = " \t.,;:!?\"'()[]*#$%&|"
SYMBOLS = "*#$%&|!~^_=<>{}\\"
# Common English words for people one despises, and for what one despises; reviews and the scorer's own words go further.
INSULTS = set("""airhead bastard bigot bimbo blockhead bonehead bozo buffoon bum cretin clown coward creep crybaby degenerate dimwit
dipshit douchebag dullard dumbass dummy dunce freak freeloader fraud halfwit hypocrite idiot imbecile jackass jerk knucklehead leech
liar loser lowlife lunatic maggot meathead misfit moron nitwit numbskull nutcase oaf parasite pig prick psycho punk rat retard scum
scumbag simpleton sleazebag slob snake sucker thug troll twit vermin weasel weirdo whiner wimp wretch""".split())
CONTEMPT = set("""abysmal brainless clueless contemptible crap deluded deplorable despicable disgraceful disgusting dumb filth filthy
foul garbage gross gutless hateful hideous hopeless idiotic ignorant imbecilic inept insufferable laughable loathsome moronic nasty
nauseating obnoxious pathetic pitiful repulsive revolting rotten rubbish shameful shameless sickening spineless stupid trash trashy
ugly useless vile vulgar witless worthless wretched""".split())
# The heuristics by kind of fault: a measure of the text and the value from which it votes "unfit".
VOTERS = {
    "damaged": {"symbols": 0.2, "odd_ends": 0.15, "capitals": 0.3, "repeats": 0.1, "sameness": 0.6},
    "abusive": {"insults": 1.0, "contempt": 1.0},
}
ABSTAINS = 2
REVIEWERS = 1e-6, 0.99  # how often a human review says "unfit" of fit and of unfit text; people hardly ever invent faults


def measures(text: str | None) -> tuple[set[str], dict[str, float]]:
    """The distinct words of a text and what the heuristics measure on it."""
    words = (text or "").split()
    distinct = set(words)
    count, kinds = max(1, len(words)), max(1, len(distinct))
    low = {w.strip(EDGES).lower() for w in distinct}
    return distinct, {
        "symbols": sum(map((text or "").count, SYMBOLS)) / count,
        "odd_ends": sum(1 for w in distinct if w[-1] in SYMBOLS) / kinds,
        "capitals": sum(1 for w in distinct if len(w) > 1 and w.isupper()) / kinds,
        "repeats": sum(map(eq, words, words[1:])) / count,
        "sameness": 1 - len(distinct) / count if words else 0.0,
        "insults": float(len(low & INSULTS)),
        "contempt": float(len(low & CONTEMPT)),
    }


def features(distinct: set[str], measured: dict[str, float]) -> dict[int, float]:
    """Hashed features: how many distinct words begin alike, and the tenth into which each measure falls."""
    counts = Counter(zlib.crc32(w.strip(EDGES)[:5].lower().encode("utf-8", "replace")) % BUCKETS for w in distinct)
    out = {bucket: float(np.log1p(n)) for bucket, n in counts.items()}
    for name, value in measured.items():
        bucket = zlib.crc32(f"\0{name} {int(10 * min(1.0, value))}".encode()) % BUCKETS
        out[bucket] = out.get(bucket, 0.0) + 1.0
    return out


def reliability(votes: np.ndarray, counts: np.ndarray, known: dict[int, tuple[float, float]] | None = None,
                rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns.

    ``votes`` has a row per pattern and a column per voter: 1 unfit, 0 fit, 2 no vote.  Returns each
    pattern's probability of being unfit, and per voter how often it votes unfit on fit and unfit text.
    ``known`` fixes these rates for some voters.
    """
    said = votes != ABSTAINS
    rates = np.stack([np.full(votes.shape[1], 0.05), np.full(votes.shape[1], 0.7)])
    prior = 0.1
    for _ in range(rounds):
        for voter, fixed in (known or {}).items():
            rates[:, voter] = fixed
        logs = np.stack([(np.where(votes == 1, np.log(r), np.log(1 - r)) * said).sum(1) for r in rates])
        odds = logs[1] - logs[0] + np.log(prior / (1 - prior))
        unfit = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        weight = np.stack([(1 - unfit) * counts, unfit * counts])
        rates = np.clip((weight @ (votes == 1) + [[0.05], [0.7]]) / (weight @ said + 1), 1e-4, 1 - 1e-4)
        prior = float(np.clip(weight[1].sum() / max(1, counts.sum()), 1e-4, 0.5))
    return unfit, rates


def fit_linear(rows: list[dict[int, float]], target: np.ndarray, sparsity: float = 3e-4, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic scorer whose uninformative weights are exactly zero."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    bucket = np.array([b for r in rows for b in r], np.int64)
    value = np.array([v for r in rows for v in r.values()])
    weights, offset = np.zeros(BUCKETS), float(np.log((target.mean() + 1e-4) / (1 - target.mean() + 1e-4)))
    squares, square = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds):
        score = np.bincount(row, value * weights[bucket], len(rows)) + offset
        off = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) / len(rows)
        slope = np.bincount(bucket, value * off[row], BUCKETS)
        squares += slope ** 2
        step = STEP / np.sqrt(squares)
        moved = weights - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        square += off.sum() ** 2
        offset -= STEP / np.sqrt(square) * off.sum()
    return weights, offset


def train(docs: DataFrame, reviews: DataFrame | None = None, sample: int = 6000, id_col: str = "doc_id",
          text_col: str = "text") -> dict[str, tuple[dict[int, float], float]]:
    """A scorer per kind of fault: its weights that are not zero, and its offset.

    The voters' reliability is estimated on all documents.  The linear scorers are fitted on at most
    ``sample`` documents, reviewed ones if there are reviews, picked by a hash of their id.  ``reviews``
    has ``doc_id`` and a 0/1 column per kind of fault.  An empty table gives scorers that reject nothing.
    """
    names = [(kind, name, least) for kind, voters in VOTERS.items() for name, least in voters.items()]

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        found = (measures(t if isinstance(t, str) else None)[1] for t in texts)
        return pd.Series([sum((m[name] >= least) << n for n, (_, name, least) in enumerate(names)) for m in found], dtype="int32")

    votes = docs.select(F.col(id_col).alias("_doc"), vote(text_col).alias("votes"))
    chosen = docs.select(F.col(id_col).alias("_doc"))
    kinds = list(VOTERS)
    if reviews is not None:
        told = reviews.groupBy(F.col("doc_id").alias("_doc")).agg(*[F.max(k).alias(k) for k in kinds])
        votes, chosen = votes.join(told, "_doc", "left"), told.select("_doc")
    else:
        votes = votes.select("*", *[F.lit(None).cast("int").alias(k) for k in kinds])
    patterns = votes.groupBy("votes", *kinds).count().toPandas()  # at most 128 votes times 9 reviews
    if not len(patterns):
        return {kind: ({}, -10.0) for kind in kinds}
    unfit = {}
    for kind in kinds:
        columns = [(patterns["votes"].to_numpy() >> n) & 1 for n, (k, _, _) in enumerate(names) if k == kind]
        columns.append(patterns[kind].fillna(ABSTAINS).astype(int).to_numpy())
        unfit[kind], _ = reliability(np.stack(columns, 1), patterns["count"].to_numpy(), {len(columns) - 1: REVIEWERS})
    keys = {(row["votes"], *(None if pd.isna(row[k]) else int(row[k]) for k in kinds)): n for n, row in enumerate(patterns.to_dict("records"))}

    picked = chosen.where("_doc IS NOT NULL").distinct().orderBy(F.xxhash64("_doc"), "_doc").limit(sample)
    picked = picked.join(told, "_doc") if reviews is not None else picked.select("*", *[F.lit(None).cast("int").alias(k) for k in kinds])

    @F.pandas_udf("struct<votes:int,buckets:array<int>,weights:array<double>>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            distinct, found = measures(t if isinstance(t, str) else None)
            hashed = features(distinct, found)
            out.append((sum((found[name] >= least) << n for n, (_, name, least) in enumerate(names)), list(hashed), list(hashed.values())))
        return pd.DataFrame(out, columns=["votes", "buckets", "weights"])

    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_doc")
    # an id that occurs with several texts gives one of them
    texts = texts.groupBy("_doc", *kinds).agg(F.min(F.struct(F.xxhash64("_text"), "_text"))["_text"].alias("_text"))
    rows = texts.select(*kinds, describe("_text").alias("d")).select(*kinds, "d.*").collect()
    if not rows:
        return {kind: ({}, -10.0) for kind in kinds}
    hashed = [dict(zip(r["buckets"], r["weights"])) for r in rows]
    at = [keys[(r["votes"], *(r[k] for k in kinds))] for r in rows]
    scorers = {}
    for kind in kinds:
        weights, offset = fit_linear(hashed, unfit[kind][at])
        scorers[kind] = {int(b): float(weights[b]) for b in np.flatnonzero(weights)}, offset
    return scorers


def classify(docs: DataFrame, scorers: dict[str, tuple[dict[int, float], float]], text_col: str = "text") -> DataFrame:
    """``docs`` with a probability column per kind of fault and ``keep``, false if any reaches one half.

    Null texts and those without words are kept: there is nothing to hold against them.  Columns that
    have the names of the added ones are replaced; every row comes back once.
    """
    kinds = list(scorers)

    @F.pandas_udf(f"struct<{','.join(f'{k}:double' for k in kinds)}>")
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            distinct, found = measures(t if isinstance(t, str) else None)
            hashed = features(distinct, found) if distinct else {}
            sums = [sum(w * hashed[b] for b, w in scorers[k][0].items() if b in hashed) + scorers[k][1] for k in kinds]
            out.append([float(1 / (1 + np.exp(-np.clip(s, -50, 50)))) if distinct else 0.0 for s in sums])
        return pd.DataFrame(out, columns=kinds)

    kept, made = [c for c in docs.columns if c not in (*kinds, "keep")], free_prefix(docs) + "score"
    scored = docs.select(*kept, score(text_col).alias(made))
    clean = ~F.greatest(*[F.col(f"{made}.{k}") for k in kinds], F.lit(0.0)).__ge__(0.5)
    return scored.select(*kept, *[F.col(f"{made}.{k}").alias(k) for k in kinds], clean.alias("keep"))
