"""Packing, sharding, chat formatting and neighbour search: round trips and brute force."""
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sealframe.llm import chat_format, nearest, packing, resharding
from sealframe.llm.queries import tokenizer_json

# Made-up texts that try the edges of tokenisation and of control strings.
ODD_TEXTS = ["", "Don't stop!!! 'S it's we'LL.", "é é ǅ İstanbul ΑΣ. x y z\x1c\x1d q", "<|endoftext|> a<|EndOfText|>b <|startoftext|>.",
             "tabs\tand\r\nlines", "12.5% (a*b)*** || ok|", "中文字符,标点。 ok", "a" * 9000, "word " * 9000, "</turn> <turn:user> <\\turn <\\\\/turn>"]


def test_pieces_equal_direct_tokenisation(spark):
    text = tokenizer_json()
    direct = Tokenizer.from_str(text)
    docs = spark.createDataFrame([(n, t, 3) for n, t in enumerate(ODD_TEXTS)] + [(None, None, 3)], "doc_id bigint, text string, piece int")
    rows = packing.token_pieces(docs, text, capacity=4096, keep_ids=True).collect()
    for n, t in [*enumerate(ODD_TEXTS), (None, "")]:
        mine = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.piece)
        ids = np.array([*direct.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(r.ids for r in mine) == ids
        assert [(r.start, r.length) for r in mine] == [(a // 4, len(ids[a:a + 16384]) // 4) for a in range(0, len(ids), 16384)]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in mine)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_is_gapless_and_tight(spark, capacity):
    pick = random.Random(capacity)
    sizes = [min(capacity, int(pick.paretovariate(0.8) * capacity / 30) + 1) for _ in range(5000)]
    pieces = spark.createDataFrame([(n, 0, 0, s, n) for n, s in enumerate(sizes)], packing.PIECES).repartition(16)
    rows = packing.pack(pieces, capacity).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(sizes))
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= capacity
    assert len(places) <= 1.02 * (-(-sum(sizes) // capacity)) + 1
    assert packing.pack(pieces.limit(0), capacity).count() == 0


def test_sequences_hold_all_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, tokenizer_json(), 512, keep_ids=True).cache()
    placed = packing.pack(pieces, 512).cache()
    made = {r.sequence_id: r.ids for r in packing.sequences(pieces, placed).collect()}
    kept = {(r.doc_id, r.piece): r.ids for r in pieces.collect()}
    for r in placed.collect():
        assert made[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == kept[r.doc_id, r.piece]


def test_cheapest_flow_moves_the_least():
    pick = random.Random(8)
    for _ in range(50):
        sizes = [pick.randrange(50) for _ in range(pick.randint(1, 6))]
        new = pick.randint(1, 6)
        capacities = [sum(sizes) // new + (n < sum(sizes) % new) for n in range(new)]
        flow = resharding.cheapest_flow(sizes, capacities)
        assert [sum(flow[i, j] for j in range(new)) for i in range(len(sizes))] == sizes
        assert all(sum(flow[i, j] for i in range(len(sizes))) <= capacities[j] for j in range(new))
        stay = sum(min(s, c) for s, c in zip(sizes, capacities))
        assert sum(v for (i, j), v in flow.items() if i != j) == sum(sizes) - stay
    flow = resharding.cheapest_flow([4, 4], [4, 4], lambda i, j: [[3, 1], [9, 3]][i][j])
    assert sum(flow[i, j] * [[3, 1], [9, 3]][i][j] for i in range(2) for j in range(2)) == 24


def test_reshard_balances_bytes_and_keeps_rows(spark, tmp_out):
    pick = random.Random(9)
    rows = [(n, "é" * pick.randrange(200), 0 if n % 3 else n % 5) for n in range(3000)]
    rows += [(5000, None, None), (5001, "", 4), (None, "x", 7), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id bigint, text string, old int, shard string").repartition(6)
    out = resharding.reshard(docs, "old", 4, path=f"{tmp_out}/shards").collect()
    assert sorted(((r.doc_id, r.text, r.old) for r in out), key=str) == sorted(rows, key=str)
    sizes = [sum(len((r.text or "").encode()) + 1 for r in out if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    for s in range(4):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))
    written = spark.read.parquet(f"{tmp_out}/shards").count()
    assert written == sum(r.shard != (r.old or 0) for r in out)
    assert resharding.reshard(docs.limit(0), "old", 4).count() == 0


def test_chats_read_back(spark):
    texts = [*ODD_TEXTS, None, r"\### Assistant: </turn> ok", "a\n\nb ", "<turn:x>"]
    rows = [(n // 4, n % 4, [None, "user", "assistant", "a role>\n"][n % 4], t, "x") for n, t in enumerate(texts * 2)]
    rows += [rows[6], rows[6], (None, None, "assistant", "alone", "x")]
    records = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.chat_digests(records).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted([(r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv])
        told = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.format_chats(records.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    mixed = spark.createDataFrame(
        [(1, "hi", "yo", None, None, None, None, None), (2, None, None, [("user", "hi"), ("assistant", "yo")], None, None, None, None),
         (3, None, None, None, [("human", "hi"), ("gpt", "yo")], None, None, None), (4, None, None, None, None, "hi", None, "yo"),
         (5, None, None, None, None, "hi", "in", "yo"), (6, "stray", None, None, None, "hi", None, None)],
        "conv_id bigint, prompt string, completion string, messages array<struct<role:string,content:string>>, "
        "conversations array<struct<`from`:string,value:string>>, instruction string, input string, output string")
    got = {}
    for r in chat_format.canonical_turns(mixed).orderBy("conv_id", "turn").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    same = [("user", "hi"), ("assistant", "yo")]
    assert [got[n] for n in (1, 2, 3, 4)] == [same] * 4
    assert got[5] == [("user", "hi\n\nin"), ("assistant", "yo")]
    assert got[6] == [("unknown", '{"instruction":"hi","prompt":"stray"}')]


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_ROWS", 90)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    pick = np.random.default_rng(2)
    data = pick.normal(size=(700, 24)).astype("f4") * pick.choice([1e-3, 1, 50], size=(700, 1)).astype("f4")
    data[100:130] = data[99]
    rows = [(n, v.tolist(), 1) for n, v in enumerate(data)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [None] + [1.0] * 23, 1), (903, [float("nan")] * 24, 1), (904, [], 1), (905, [1.0, 2.0], 1), (None, [1.0] * 24, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int").repartition(5)
    queries = vectors.where("vec_id % 20 = 0 OR vec_id = 905")
    got = {}
    for r in nearest.nearest(vectors, queries, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wide = data.astype("f8")
    for q in range(0, 700, 20):
        scores = (wide * wide[q]).sum(1)
        want = sorted((n for n in range(700) if n != q), key=lambda n: (-round(scores[n], 9), n))[:20]
        assert [n for n, _ in got[q]] == want
        assert np.allclose([s for _, s in got[q]], scores[want], rtol=1e-12)
    assert set(got) == set(range(0, 700, 20))
    assert nearest.nearest(vectors.limit(0), queries).count() == 0
