"""Line and near-duplicate removal against brute force."""
import random
from itertools import combinations

import pyarrow as pa
import xxhash

from sealframe.llm import line_dedup, simhash
from sealframe.llm.common import slices
from sealframe.llm.components import components


def near(a, b):
    """Whether two different strings or lists of words are one edit apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def expected(docs):
    """Texts after keeping only lines without an earlier equal or near line."""
    seen, out = [], {}
    first = {}
    for doc, text in docs:
        for n, line in enumerate((text or "").split("\n")):
            key = line_dedup.normal(line)
            if key and key not in first:
                first[key] = (doc, n)
    places = sorted((p, k) for k, p in first.items())
    for n, (place, line) in enumerate(places):
        if len(line) >= 16 and any(len(x) >= 16 and near(line, x) for _, x in places[:n]):
            continue
        words = line.split()
        if len(words) >= 8 and any(len(x.split()) >= 8 and near(words, x.split()) for _, x in places[:n]):
            continue
        seen.append(place)
    for doc, text in docs:
        out[doc] = None if text is None else "\n".join(
            x for n, x in enumerate(text.split("\n")) if not x.strip() or (doc, n) in seen)
    return out


def test_dedup_lines_equals_brute_force(spark):
    pick = random.Random(2)
    base = ["".join(pick.choice("ab cde") for _ in range(pick.choice([5, 15, 16, 17, 31, 32, 33, 48, 70]))) for _ in range(60)]
    lines = list(base)
    for line in base:
        for _ in range(3):
            at, kind = pick.randrange(len(line)), pick.randrange(4)
            lines.append([line[:at] + line[at + 1:], line[:at] + "x" + line[at:], line[:at] + "y" + line[at + 1:],
                          line[:at // 2] + "q" + line[at // 2 + 1:at] + "q" + line[at + 1:]][kind])
    docs = [(n, "\n".join(pick.choice([*lines, "", "  "]) for _ in range(8))) for n in range(70)]
    docs += [(100, None), (101, ""), (102, "\n\n")]
    frame = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id bigint, text string, line int").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()}
    assert got == expected(docs)


def test_dedup_lines_with_one_word_edited_equals_brute_force(spark):
    pick = random.Random(5)
    word = lambda: pick.choice(["river", "house", "green", "morning", "bread", "quiet"]) + str(pick.randrange(3))
    lines = []
    for size in [6, 7, 8, 9, 10, 15, 16, 17, 23, 24, 25, 33, 60] * 3:
        lines.append(line := [word() for _ in range(size)])
        for _ in range(5):
            at, kind = pick.randrange(size), pick.randrange(5)
            lines.append([line[:at] + line[at + 1:], line[:at] + ["another"] + line[at:], line[:at] + [line[at]] + line[at:],
                          line[:at] + [word() + "changed"] + line[at + 1:], line[:at // 2] + ["two"] + line[at // 2:at] + line[at + 1:]][kind])
    pick.shuffle(lines)
    docs = [(n, "\n".join(map(" ".join, lines[n * 3:n * 3 + 3]))) for n in range(len(lines) // 3)]
    docs += [(1000 + n, f"order number {n * 7919} was sent to the customer on monday") for n in range(50)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()}
    assert got == expected(docs)
    assert [got[1000 + n] for n in range(50)] == [docs[-50][1]] + [""] * 49


def test_dedup_lines_odd_rows(spark):
    long = "z" * 300_000 + " end"
    rows = [(5, "same line here\nown"), (5, "same line here\nown"), (None, "same line here"), (7, long), (8, long[:-1] + "t")]
    frame = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id bigint, text string, lines_removed string")
    out = line_dedup.dedup_lines(frame)
    assert out.columns == ["doc_id", "text", "lines_removed"]
    assert sorted(((r.doc_id, r.text[:20], r.lines_removed) for r in out.collect()), key=str) == sorted(
        [(5, "own", 1), (5, "own", 1), (None, "same line here", 0), (7, "z" * 20, 0), (8, "", 1)], key=str)
    assert line_dedup.dedup_lines(frame.limit(0)).count() == 0


def plain_fingerprint(text, shingle):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").replace("\f", " ")
             .replace("\r", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[n:n + shingle]) for n in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Smallest member of each value's group, by repeated merging."""
    parent = {v: v for v in values}
    moved = True
    pairs = [(a, b) for a, b in combinations(values, 2) if linked(a, b)]
    while moved:
        moved = False
        for a, b in pairs:
            low = min(parent[a], parent[b])
            moved |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["Ä", "b", "C", "dd", "é"]) + str(pick.randrange(9)) for _ in range(pick.choice([0, 1, 3, 4, 5, 80]))) for _ in range(60)]
    for text in texts[:]:
        words = text.split()
        if len(words) > 50:
            words[pick.randrange(len(words))] = "new"
            texts += [" ".join(words), text.upper() + " "]
    texts += [None, "", "\t\n", "a\x0bb c d e"]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, fp int").repartition(4)
    prints = {n: plain_fingerprint(t, 4) for n, t in enumerate(texts)}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == want
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    first, second, third = (" ".join(f"{name}{n}" for n in range(40)) for name in ("oak", "elm", "fir"))
    rows = [(1, first), (1, first), (1, second), (2, second), (None, third), (None, third), (None, first), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (1, second), (None, third), (3, None)], key=str)


def test_links_span_all_groups_in_every_sharding(spark, monkeypatch):
    pick = random.Random(6)
    values = [pick.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        for _ in range(6):
            values.append(v := v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    values = sorted(set(values))
    want = groups(values, lambda a, b: (a ^ b).bit_count() <= 4)
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "fp bigint")
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    for rows in (64, 1e-3, 1e-6):
        monkeypatch.setattr(simhash, "shard_masks", lambda n, r, masks=simhash.shard_masks: masks(int(64 / rows), r))
        linked = simhash.near_links(frame, 4)
        got = groups(values, lambda a, b, s={(r.a, r.b) for r in linked.collect()}: (simhash.signed(a), simhash.signed(b)) in s or (simhash.signed(b), simhash.signed(a)) in s)
        assert got == want
        monkeypatch.undo()
        monkeypatch.setattr(simhash, "TILE_ROWS", 7)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(5, n) for n in range(6, 40)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links + links[:9], "a bigint, b bigint")).collect()}
    assert got == {n: 100 for n in range(100, 161)} | {n: 5 for n in range(5, 40)} | {n: 200 for n in (200, 201, 202)}


def test_texts_without_repeats_are_built_a_few_at_a_time(monkeypatch):
    sizes = []
    monkeypatch.setattr(line_dedup, "slices", lambda batches: (sizes.append(b.num_rows) or b for b in slices(batches)))
    texts = pa.array(["a\n\nb\nc", None, "", "a"] * 500)
    numbers = pa.array([[0, 3], None, None, None] * 500, pa.list_(pa.int32()))
    found = line_dedup._without_repeats(texts, numbers).to_pylist()
    assert [(f["text"], f["removed"]) for f in found] == [("a\n\nc", 1), (None, 0), ("", 0), ("", 1)] * 500
    assert max(sizes) < len(texts)
