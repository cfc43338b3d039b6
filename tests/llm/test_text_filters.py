"""Quality, language, licences and benchmark matches on small made-up texts."""
import random
import textwrap

import numpy as np
import pytest

from sealframe.llm import decontamination, language_id, licenses, quality

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentences(seed, count=60, words=("the", "river", "house", "walks", "green", "little", "bread", "morning", "quiet", "road")):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", "s", "ly"]) + str(seed % 7 if n % 9 == 0 else "") for n in range(count)) + "."


def edits(a, b):
    """Fewest word edits from a to any run of b, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return min(row)


def test_least_edits_equals_the_full_table():
    pick = random.Random(1)
    for _ in range(400):
        a = [pick.choice("abc") for _ in range(pick.randint(1, 70))]
        b = [pick.choice("abcd") for _ in range(pick.randint(0, 90))]
        want, got = edits(a, b), decontamination.least_edits(a, b, len(a))
        assert (got[0] if got else len(a)) == want


def test_contaminated_finds_exact_and_edited_items_only(spark):
    item = [f"word{n}" for n in range(30)]
    changed = item.copy()
    changed[3], changed[17] = "other", "thing"
    del changed[25]
    far = [w if n % 3 else "x" for n, w in enumerate(item)]
    docs = [(1, "before " + " ".join(item).upper() + "!! after"), (2, "a\n" + ", ".join(changed)), (3, " ".join(far)), (4, None),
            (5, ""), (5, " ".join(item)), (5, " ".join(item)), (None, " ".join(item)), (6, " ".join(item[:15]))]
    docs = spark.createDataFrame([(i, t, "item") for i, t in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "..."), (7, " ".join(item))], "item_id bigint, text string")
    got = [(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated(docs, bench).collect()]
    assert sorted(got, key=str) == sorted([(1, 7, 0), (2, 7, 3), (5, 7, 0), (5, 7, 0), (None, 7, 0)], key=str)
    left = decontamination.without_benchmark(docs, bench)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 6]
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == len(docs.collect())


def test_contaminated_equals_brute_force(spark):
    pick = random.Random(3)
    items = [[pick.choice("abcdefgh") * 2 for _ in range(pick.randint(6, 14))] for _ in range(12)]
    texts = []
    for _ in range(80):
        text = [pick.choice("abcdefgh") * 2 for _ in range(30)]
        copy = [w if pick.random() > 0.12 else "zz" for w in pick.choice(items)]
        texts.append(text[:10] + copy + text[10:])
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id bigint, text string")
    want = {(d, i, edits(item, text)) for d, text in enumerate(texts) for i, item in enumerate(items)
            if edits(item, text) <= int(0.2 * len(item))}
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated(docs, bench).collect()} == want


def test_licences_by_canonical_wording(spark):
    mit = "MIT License\nCopyright (c) 2020 Someone\n" + licenses.TEXTS["MIT"]
    rows = [(1, "some text\nreleased under  the M I T licence.\nReleased under the MIT Licence!"), (2, mit.split("\n", 1)[1]),
            (3, None), (4, ""), (5, "Licensed under CC BY-NC 4.0.\nmore"), (5, "Licensed under CC BY-NC 4.0.\nmore"), (None, "...")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, license_id string")
    known = licenses.known_licenses(spark)
    got = sorted((r.doc_id, r.line, r.license_id) for r in licenses.find_licenses(docs, known).collect())
    assert got == [(1, 2, "MIT"), (2, -1, "MIT"), (2, 1, "MIT"), (5, 0, "CC-BY-NC-4.0"), (5, 0, "CC-BY-NC-4.0")]
    assert licenses.find_licenses(docs.limit(0), known).count() == 0


def test_licence_texts_inside_documents(spark):
    texts = {file.stem: file.read_text() for file in licenses.TEXT_FOLDER.glob("*.txt")} | licenses.TEXTS
    names = sorted(texts)
    rows = [(n, f"Some Title\n\nCopyright 2020 Someone\n\n{texts[name]}\nmore words") for n, name in enumerate(names)]
    wrapped = "\n".join(textwrap.wrap(texts["MIT"], 50))
    rows += [(100, f"import this\n\n{wrapped}\n{wrapped}\nend"), (101, texts["MIT"][:-20]), (102, texts["BSD-3-Clause"].replace("2. ", "* ").replace("1. ", "* ").replace("3. ", "* "))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.line, r.license_id) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect())
    second = 2 + wrapped.count("\n") + 1
    assert got == [(n, 4, name) for n, name in enumerate(names)] + [
        (100, 2, "MIT"), (100, second, "MIT"), (102, -1, "BSD-3-Clause"), (102, 0, "BSD-3-Clause")]


def test_language_evidence_is_fused(spark):
    german, english = ["der", "die", "und", "nicht", "haus", "strasse"], ["the", "and", "house", "street", "not", "with"]
    docs = [(n, sentences(n, words=w), lang, "s", 1) for n in range(20) for lang, w in (("de", german), ("en", english))]
    model = language_id.train_text_model(spark.createDataFrame(docs + [(99, None, "fr", "s", 1), (98, "x", None, "s", 1)], DOCS))
    assert model[0] == ["de", "en"]
    pages = [(n, "https://a.example.de/x", f"<p>{sentences(n, words=german)}</p>") for n in range(30)]
    pages += [(n, "https://b.example.com/", f"<html lang='en'><p>{sentences(n, words=english)}") for n in range(30, 60)]
    pages += [(60, "https://a.example.de/empty", ""), (61, "http://b.example.com/none", None), (62, None, None), (63, "no address", "<html lang=en></html>"),
              (None, "https://a.example.de/", "<script>the and house</script>"), (0, pages[0][1], pages[0][2])]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, lang string")
    rows = language_id.identify(frame, model).collect()
    assert len(rows) == len(pages)
    lang = {r.page_id: r.lang for r in rows}
    assert all(lang[n] == "de" for n in range(30)) and all(lang[n] == "en" for n in range(30, 60))
    assert (lang[60], lang[61], lang[63], lang[None]) == ("de", "en", "en", "de")
    assert all(0.5 <= r.probability <= 1.0000001 for r in rows)
    assert language_id.identify(frame.limit(0), model).count() == 0


def test_languages_of_held_out_pages(spark, sf):
    docs, pages = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/pages.parquet")
    found = language_id.identify(pages, language_id.train_text_model(docs))
    assert found.where("text_lang = declared").count() > 0.97 * pages.count()


def test_reliability_recovers_the_voters():
    pick = np.random.default_rng(5)
    unfit = pick.random(40_000) < 0.15
    hits, misses = [0.9, 0.6, 0.7], [0.02, 0.05, 0.1]
    votes = np.stack([pick.random(len(unfit)) < np.where(unfit, h, m) for h, m in zip(hits, misses)], 1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, rates = quality.reliability(patterns, counts)
    assert np.allclose(rates[1], hits, atol=0.05) and np.allclose(rates[0], misses, atol=0.02)


def test_classifier_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    reviews = labels.selectExpr("doc_id", "1 - quality AS damaged", "toxic AS abusive")
    scorers = quality.train(docs, reviews.where("doc_id % 2 = 0"))
    rows = quality.classify(docs, scorers).join(reviews.where("doc_id % 2 = 1").toDF("doc_id", "was_damaged", "was_abusive"), "doc_id").collect()
    clean = [r.keep for r in rows if not r.was_damaged and not r.was_abusive]
    assert sum(clean) > 0.99 * len(clean)
    assert sum(r.damaged >= 0.5 for r in rows if r.was_damaged) > 0.95 * sum(r.was_damaged for r in rows)
    assert sum(r.abusive >= 0.5 for r in rows if r.was_abusive) > 0.8 * sum(r.was_abusive for r in rows)


@pytest.mark.parametrize("reviewed", [False, True])
def test_classifier_keeps_odd_rows(spark, reviewed):
    good = [(n, sentences(n), "en", "s", 1) for n in range(200)]
    shouting = [(1000 + n, " ".join(f"{w.upper()}!!" for w in sentences(n).split()), "en", "s", 1) for n in range(30)]
    odd = [(5000, None, None, None, None), (5001, "", "en", "s", 0), (5002, " \n ", "en", "s", 0), (None, sentences(4), "en", "s", 1), *good[:2]]
    docs = spark.createDataFrame([(*r, 0.5) for r in good + shouting + odd], DOCS + ", damaged double")
    reviews = spark.createDataFrame([(1, 0, 0), (1000, 1, 0), (1000, 1, None), (77, None, 0)], "doc_id bigint, damaged int, abusive int")
    rows = quality.classify(docs, quality.train(docs, reviews if reviewed else None)).collect()
    assert len(rows) == len(good + shouting + odd)
    assert all(r.keep for r in rows if r.doc_id is None or not 1000 <= r.doc_id < 5000)
    if not reviewed:
        assert not any(r.keep for r in rows if r.doc_id is not None and 1000 <= r.doc_id < 5000)
    assert quality.classify(docs.limit(0), quality.train(docs.limit(0))).count() == 0
