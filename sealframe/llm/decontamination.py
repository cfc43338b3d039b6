"""Finding documents that contain benchmark items, also with some words changed.

An item of n words may differ in up to a fifth of them.  Cut into one piece more than that budget, at
least one piece survives unchanged wherever the item occurs, so an exact search for all pieces at once
finds every candidate place, and Myers' bit-parallel distance over words then decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import broadcast_if_small, saved, slices

WORD_BREAK = re.compile(r"[\W_]+")
ITEMS_AT_ONCE = 20_000


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return WORD_BREAK.sub(" ", (text or "").lower()).split()


def pieces(item: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """``item`` cut into ``budget + 1`` runs of nearly equal length, each with its offset."""
    cuts = [len(item) * n // (budget + 1) for n in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_edits(item: list[str], text: list[str], budget: int) -> tuple[int, int] | None:
    """The fewest word edits that turn ``item`` into some run of ``text``, and where that run ends.

    None if more than ``budget`` are needed.  One step per word of ``text``, whatever the item's length,
    because a column of the distance table is held in the bits of two integers.
    """
    masks: dict[str, int] = {}
    for n, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << n
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, edits = full, 0, len(item)
    best = None
    for end, word in enumerate(text, 1):
        match = masks.get(word, 0)
        diagonal = (((match & plus) + plus) ^ plus | match | minus) & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if edits <= budget and (best is None or edits < best[0]):
            best = edits, end
    return best


def _search(items: list[tuple[int, list[str]]], rate: float):
    """A function over batches of (id, text) that reports the items each text contains."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, list[tuple[int, int]]] = {}
        budgets = [int(len(item) * rate) for _, item in items]
        for n, (_, item) in enumerate(items):
            for offset, piece in pieces(item, budgets[n]):
                places.setdefault(f" {' '.join(piece)} ", []).append((n, offset))
        automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            automaton.add_word(piece, (piece.count(" "), where))
        automaton.make_automaton()
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                joined = f" {WORD_BREAK.sub(' ', (text or '').lower()).strip()} "
                split: list[str] = []
                found: dict[int, tuple[int, int]] = {}
                seen = set()
                counted = spaces = 0  # hits come in the order of their ends, so each stretch is counted once
                for end, (inside, where) in automaton.iter(joined):
                    split = split or joined.split()
                    spaces += joined.count(" ", counted, end + 1)
                    counted = end + 1
                    at = spaces - inside
                    for n, offset in where:
                        start = at - offset
                        if (n, start) in seen or found.get(n, (1,))[0] == 0:
                            continue
                        seen.add((n, start))
                        item, budget = items[n][1], budgets[n]
                        low = max(0, start - budget)
                        hit = least_edits(item, split[low:max(0, start) + len(item) + budget], budget)
                        if hit and (n not in found or hit[0] < found[n][0]):
                            found[n] = hit[0], low + hit[1]
                rows += [(doc, items[n][0], edits, len(items[n][1]), end) for n, (edits, end) in sorted(found.items())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])],
                    names=["doc_id", "item_id", "edits", "item_words", "end_word"])

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains with at most ``rate`` of its words edited.

    Columns: ``doc_id``, ``item_id``, ``edits`` (fewest found), ``item_words`` and ``end_word``, the
    number of document words up to the end of the match.  Case, punctuation and line breaks do not count.
    Null or wordless texts and items match nothing; items with null ids are reported with a null id;
    repeated rows are reported as often as they occur; other columns are ignored.  Items are searched in
    groups of bounded size, one pass over the documents each.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    schema = "doc_id bigint, item_id bigint, edits int, item_words int, end_word int"
    found, group = None, []
    for item in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if split := words(item["text"]):
            group.append((item["item_id"], split))
        if len(group) == ITEMS_AT_ONCE:
            part = rows.mapInArrow(_search(group, rate), schema)
            found, group = part if found is None else found.unionByName(part), []
    part = rows.mapInArrow(_search(group, rate), schema) if group else None
    if part is None:
        return found if found is not None else docs.sparkSession.createDataFrame([], schema)
    return part if found is None else found.unionByName(part)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2) -> DataFrame:
    """``docs`` without those that contain a benchmark item; a row without an id goes if any such row does."""
    hits = saved(contaminated(docs, benchmark, rate).select(F.col("doc_id").alias("_hit")).distinct(), "benchmark_hits")
    hits = broadcast_if_small(hits)  # few ids: documents stay where they are
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["_hit"]), "left_anti")
