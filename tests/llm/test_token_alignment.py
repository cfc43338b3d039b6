"""Alignment of two tokenisers: fragments compose in any order, results equal a direct comparison of spans."""
import hashlib
import os
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from test_layout import ODD_TEXTS
from tokenizers import Tokenizer

from sealframe.llm import bpe, token_alignment
from sealframe.llm.token_alignment import NO_TOKENS, Fragment, Tokens, close, compose, fragment

VOCABULARIES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def plain(part):
    closed = part.closed and (part.closed[0], part.closed[1], part.closed[2].tolist(), part.closed[3].tolist())
    return [x.tolist() for x in part.head], closed, [x.tolist() for x in part.tail]


@given(st.lists(st.integers(1, 4), min_size=1, max_size=40), st.lists(st.integers(1, 4), max_size=40), st.data())
def test_fragments_compose_associatively(a_sizes, b_sizes, data):
    total = max(sum(a_sizes), sum(b_sizes))
    ends = [np.unique(np.append(np.cumsum(sizes), total)).astype(np.int64) for sizes in (a_sizes, b_sizes)]
    tokens = Tokens(ends[0] % 7, ends[0], ends[1] % 5, ends[1])
    a_cuts, b_cuts = (sorted(data.draw(st.lists(st.integers(0, len(e)), min_size=3, max_size=3))) for e in ends)
    parts = [fragment(Tokens(tokens.a[i:j], tokens.a_end[i:j], tokens.b[k:m], tokens.b_end[k:m]))
             for i, j, k, m in zip([0, *a_cuts], [*a_cuts, None], [0, *b_cuts], [*b_cuts, None])]
    w, x, y, z = parts
    assert plain(compose(compose(w, x), compose(y, z))) == plain(reduce(compose, parts)) == plain(compose(w, compose(x, compose(y, z))))
    assert plain(reduce(compose, parts)) == plain(fragment(tokens))
    none = Fragment(NO_TOKENS, None, NO_TOKENS)
    assert plain(compose(none, x)) == plain(x) == plain(compose(x, none))
    whole = reduce(compose, parts)
    assert (close(whole.head) + whole.closed).text == close(tokens).text


@pytest.fixture(scope="module")
def direct():
    """Token ids and byte spans of both tokenisers, straight from their libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    ranks = bpe.byte_level(bpe.vocabulary("byte_bpe_50k.tiktoken"))

    def spans(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [ranks.decode_single_token_bytes(i) for i in ids_a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            return [], []
        out = []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            out.append(list(zip(ids, [0, *ends], ends)))
        return out

    return spans


def links(a, b):
    """Pairs of ids whose spans overlap, found by walking both lists."""
    i = j = 0
    while i < len(a) and j < len(b):
        yield a[i][0], b[j][0]
        end_a, end_b = a[i][2], b[j][2]
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)


def groups(a, b):
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    return ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                    for low, high in zip([0, *cuts], cuts))


# Made-up texts: long ones without spaces or with lines of one word, double spaces, and a sign that stands for a space.
TEXTS = [*ODD_TEXTS, None, " two  spaces ", "▁ sign", "the cat sat\non\nthe mat. " * 60, "one\nword\n" * 150, "中文" * 400,
         "tail  \n\n x" * 90, "the cat", "the cat", "the dog's", "<s> </s> <unk> <0x0A>"]


def test_documents_equal_direct_alignment(spark, direct, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 40)
    rows = [(n, text, 1) for n, text in enumerate(TEXTS)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(5)  # a clashing column name
    files = [bpe.vocabulary(name) for name in VOCABULARIES]
    both = [direct(text or "") for _, text, _ in rows]
    held = [Counter(links(*sides)) for sides in both]
    counts = Counter(pair for pairs in held for pair in pairs)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    want = []
    for (doc, _, _), (a, b), pairs in zip(rows, both, held):
        text = groups(a, b) if len(a) < 5000 else None
        want.append((doc, len(a), len(b), len({e for _, _, e in a} & {e for _, _, e in b}), sum(pairs.values()),
                     sum(n for p, n in pairs.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in pairs.items()),
                     text and hashlib.sha256(text.encode()).hexdigest()))
    got = {r.doc_id: tuple(r) for r in token_alignment.alignment_scores(docs, *files, range_chars=200).collect()}
    assert len(got) == len(want)
    for row in want:
        mine = got[row[0]]
        assert mine[:-1] == row[:-1], TEXTS[row[0] or 0]
        assert row[-1] is None or mine[-1] == row[-1]
    whole = {r.doc_id: tuple(r) for r in token_alignment.alignment_scores(docs, *files).collect()}
    assert whole == got
    assert token_alignment.alignment_scores(docs.limit(0), *files).count() == 0
