"""Fill-in-the-middle texts: cuts against a regular expression, outputs against a direct construction."""
import hashlib
import random
import re

import numpy as np
import pytest

from sealframe.llm import fill_middle as fim

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]")
# Made-up texts: blocks of offsets ending inside words, runs without letters, marks that imitate the markers.
TEXTS = ["", None, "word", "a b", "é中🙂x\r\n\x00y[`{@", "<P> stays", "half <", "P> half <M", "x<S" * 5, "ab " * 60_000, "." * 70_000 + "abc",
         "q" * 65_535 + " z", "q" * 65_536 + "z", "q" * 65_537, "." * 65_535, "." * 65_536]


@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_cut_places_are_token_ends(text):
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    places = fim.cut_places(text)
    assert len(places) == len(ends)
    for k in {0, len(ends) - 1, len(ends) // 2, *random.Random(1).choices(range(len(ends)), k=50)}:
        assert places.select(k) == ends[k]
    with pytest.raises(IndexError):
        places.select(len(ends))


def test_all_kinds_of_containers_select_alike():
    pick = np.random.default_rng(2)
    masks = [pick.random(fim.SPAN) < share for share in (0.001, 0.5, 0.0, 1.0)] + [np.arange(500) % 100 > 3]
    places = fim.BoundarySet(iter(masks))
    assert {kind for _, kind, _ in places.containers} == {"array", "bitmap", "runs"}
    members = np.flatnonzero(np.concatenate(masks))
    for k in [0, len(members) - 1, *pick.integers(0, len(members), 300).tolist()]:
        assert places.select(k) == members[k]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * n:8 * n + 8], 16) for n in range(4)]
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= 90:
        return doc_id, len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_direct_construction_and_turn_back(spark):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS * 6)]
    rows += [(None, "no id", "x"), (3, TEXTS[3], "x"), (-5, "below zero", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")  # a clashing column name
    got = [tuple(r) for r in fim.fill_middle(docs).collect()]
    def order(r):
        return r[0] is None, r[0] or 0, r[-1]

    assert sorted(got, key=order) == sorted((expected(*r[:2]) for r in rows), key=order)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    texts = sorted(hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows)
    assert sorted(r.restored_sha256 for r in fim.fill_middle_digests(docs).collect()) == texts
    assert fim.fill_middle(docs.limit(0)).count() == 0
