"""Which tokens of one tokeniser cover the same text as which tokens of another.

Both tokenisations of a text are cut into groups wherever a token of each ends at the same byte.  Long
documents are cut into byte ranges that different tasks tokenise.  A range yields a fragment: tokens before
its first common end, closed groups, and tokens after its last one.  Fragments compose associatively, so a
tree of groupings joins those of a document, whatever its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealframe.llm import bpe
from sealframe.llm.common import saved, slices

RANGE_CHARS = 1 << 16  # documents beyond this length are tokenised in ranges of about this length
FAN_IN = 16
FREQUENT_PAIRS = 500_000
# Places at which a text can be cut without changing its tokens: for byte-level tokens before a lone space or
# line break, for SentencePiece, which joins no characters across a word's start, before a lone space.
BYTE_LEVEL_CUT, PIECE_CUT = re.compile(r"(?<=\S)[ \n](?=\S)"), re.compile(r"(?<=\S) (?=\S)")
LINKS = "pairs array<bigint>, times array<bigint>"
ALIGNED = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups string, {LINKS}"
FRAGMENT = f"row bigint, doc_id bigint, n int, exact boolean, n_a bigint, n_b bigint, head binary, n_groups bigint, text string, {LINKS}, tail binary"


class Tokens(NamedTuple):
    """Token ids of both tokenisers, each with the byte offset at which it ends."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def __add__(self, later: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, later)))

    def between(self, low: int, high: int) -> Tokens:
        """Tokens that end after ``low`` and up to ``high``."""
        a, b = (slice(*np.searchsorted(end, (low, high), side="right")) for end in (self.a_end, self.b_end))
        return Tokens(self.a[a], self.a_end[a], self.b[b], self.b_end[b])


class Closed(NamedTuple):
    """Finished groups: their number and text, and how often tokens of each id pair overlap."""

    n_groups: int
    text: str
    pairs: np.ndarray  # id of the first tokeniser in the upper, of the second in the lower 32 bits
    times: np.ndarray

    def __add__(self, later: Closed) -> Closed:
        pairs, at = np.unique(np.concatenate([self.pairs, later.pairs]), return_inverse=True)
        times = np.bincount(at, np.concatenate([self.times, later.times]), len(pairs)).astype(np.int64)
        return Closed(self.n_groups + later.n_groups, self.text + later.text, pairs, times)


class Fragment(NamedTuple):
    """A range of a document.  ``closed`` is None if no two tokens end together; then ``head`` holds all tokens."""

    head: Tokens
    closed: Closed | None
    tail: Tokens


NONE = np.array([], np.int64)
NO_TOKENS = Tokens(NONE, NONE, NONE, NONE)


@lru_cache
def _marked_ids(limit: int) -> list[str]:
    return [f"{n}{mark}" for n in range(limit) for mark in ",|;"]


def close(tokens: Tokens) -> Closed:
    """Group tokens that start at one byte and end at one byte."""
    a, a_end, b, b_end = tokens
    if not len(a):
        return Closed(0, "", NONE, NONE)
    common = np.intersect1d(a_end, b_end, assume_unique=True)
    # between two neighbouring ends of either tokeniser lies exactly one overlap
    ends = np.union1d(a_end, b_end)
    overlaps = a[np.searchsorted(a_end, ends)] << 32 | b[np.searchsorted(b_end, ends)]
    pairs, times = np.unique(overlaps, return_counts=True)
    a_count, b_count = np.searchsorted(a_end, common) + 1, np.searchsorted(b_end, common) + 1  # tokens up to each common end
    a_mark, b_mark = 3 * a, 3 * b
    a_mark[a_count - 1] += 1
    b_mark[b_count - 1] += 2
    words = np.empty(len(a) + len(b), np.int64)
    words[np.arange(len(a)) + np.append(0, b_count)[np.searchsorted(common, a_end)]] = a_mark
    words[np.arange(len(b)) + a_count[np.searchsorted(common, b_end)]] = b_mark
    limit = 1 << int(max(a.max(), b.max())).bit_length()
    return Closed(len(common), "".join(map(_marked_ids(limit).__getitem__, words.tolist())), pairs, times)


def fragment(tokens: Tokens) -> Fragment:
    common = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    if not len(common):
        return Fragment(tokens, None, NO_TOKENS)
    first, last = common[0], common[-1]
    return Fragment(tokens.between(-1, first), close(tokens.between(first, last)), tokens.between(last, np.iinfo(np.int64).max))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; tokens left open between them may now end together."""
    middle = fragment((left.head if left.closed is None else left.tail) + right.head)
    if left.closed is None:
        head, closed = middle.head, middle.closed
    elif middle.closed is None:
        return Fragment(left.head, left.closed, middle.head)
    else:
        head, closed = left.head, left.closed + close(middle.head) + middle.closed
    return Fragment(head, closed, middle.tail) if right.closed is None else Fragment(head, closed + right.closed, right.tail)


class Tokenisers:
    """Tokens with their byte ends under a byte-level and a SentencePiece tokeniser."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = bpe.byte_level(ranks), bpe.pieces(model)
        size = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(n)[3:-1], 16)]) if self.b.is_byte(n) else
                        self.b.id_to_piece(n).replace("▁", " ").encode() for n in size]
        self.b_length = np.array([len(token) for token in self.b_bytes])
        self.a_length = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_length[self.a.encode_single_token(token)] = len(token)

    def tokens(self, a_text: str, b_text: str, a_start: int = 0, b_start: int = 0) -> Tokens | None:
        """Tokens of both texts, the second without the space it begins with; None if they do not spell it."""
        a = self.a.encode_to_numpy(a_text, disallowed_special=()).astype(np.int64) if a_text else NONE
        b = np.array(self.b.encode(b_text) if b_text else [], np.int64)
        if b_text and b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b" " + b_text.encode():
            return None
        return Tokens(a, a_start + np.cumsum(self.a_length[a]), b, b_start + np.cumsum(self.b_length[b]))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
             "array<bigint>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[f[0] for f in fields])


def _aligned_row(doc: int | None, n_a: int, n_b: int, closed: Closed | None, keep_groups: bool) -> tuple:
    if closed is None or not closed.n_groups:
        return doc, 0, 0, 0, 0, "", "" if keep_groups else None, NONE, NONE
    text = closed.text[:-1]
    return (doc, n_a, n_b, closed.n_groups, int(closed.times.sum()), hashlib.sha256(text.encode()).hexdigest(),
            text if keep_groups else None, closed.pairs, closed.times)


def _align_short(ranks: bytes, model: bytes, keep_groups: bool) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenisers(ranks, model)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = both.tokens(" " + text, text) if text else None
                rows.append(_aligned_row(doc, *(map(len, found[::2]) if found else (0, 0)), found and close(found), keep_groups))
            yield _table(rows, ALIGNED)

    return align


def ranges(text: str, chars: int) -> Iterator[tuple[str, str, int, int]]:
    """Cut a text, after the space put before it, into ranges of about ``chars`` characters.

    Yields the part for each tokeniser, the second without its first space, and the byte at which each starts.
    The two are cut at different places where their tokens demand it, and a part may be empty.
    """
    def cuts(pattern: re.Pattern) -> Iterator[int]:
        at = 0
        for least in range(chars, len(text), chars):
            if at < least:
                found = pattern.search(text, least)
                at = found.start() if found else len(text)
            yield at
        yield len(text)

    a_from = b_from = a_byte = b_byte = 0
    for a_to, b_to in zip(cuts(BYTE_LEVEL_CUT), cuts(PIECE_CUT)):
        a_part = text[a_from:a_to] if a_from else " " + text[:a_to]
        b_part = text[b_from + (b_from > 0):b_to]
        yield a_part, b_part, a_byte, b_byte
        a_from, a_byte = a_to, a_byte + len(a_part.encode())
        if b_part:
            b_from, b_byte = b_to, b_byte + 1 + len(b_part.encode())


def _cut_long(chars: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row, doc, text = (column[0].as_py() for column in batch.columns)
            for n, part in enumerate(ranges(text, chars)):
                yield _table([(row, doc, n, *part)], RANGE)

    return cut


RANGE = "row bigint, doc_id bigint, n int, a_text string, b_text string, a_start bigint, b_start bigint"


def _stored(tokens: Tokens) -> bytes:
    return np.concatenate([[len(tokens.a)], *tokens]).astype(np.int64).tobytes()


def _loaded(raw: bytes) -> Tokens:
    n, *_ = values = np.frombuffer(raw, np.int64)
    m = (len(values) - 1 - 2 * n) // 2
    return Tokens(*np.split(values[1:], [n, 2 * n, 2 * n + m]))


def _fragment_row(row: int, doc: int | None, n: int, exact: bool, n_a: int, n_b: int, part: Fragment) -> tuple:
    closed = part.closed or Closed(0, None, NONE, NONE)
    return row, doc, n, exact, n_a, n_b, _stored(part.head), *closed, _stored(part.tail)


def _fragments(ranks: bytes, model: bytes) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenisers(ranks, model)
        for batch in slices(batches, 1):
            row, doc, n, *part = (column[0].as_py() for column in batch.columns)
            found = both.tokens(*part)
            tokens = found or NO_TOKENS
            yield _table([_fragment_row(row, doc, n, found is not None, len(tokens.a), len(tokens.b), fragment(tokens))], FRAGMENT)

    return make


def _joined(table: pa.Table) -> tuple:
    """One fragment row from those of neighbouring ranges."""
    rows = sorted(table.to_pylist(), key=lambda r: r["n"])
    parts = [Fragment(_loaded(r["head"]), None if r["text"] is None else
                      Closed(r["n_groups"], r["text"], np.array(r["pairs"], np.int64), np.array(r["times"], np.int64)),
                      _loaded(r["tail"])) for r in rows]
    total = [sum(r[name] for r in rows) for name in ("n_a", "n_b")]
    return rows[0]["row"], rows[0]["doc_id"], rows[0]["n"] // FAN_IN, all(r["exact"] for r in rows), *total, reduce(compose, parts)


def _align_long(docs: DataFrame, ranks: bytes, model: bytes, chars: int, keep_groups: bool) -> DataFrame:
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = saved(keyed.mapInArrow(_cut_long(chars), RANGE), "ranges")
    most = (parts.agg(F.max("n")).first()[0] or 0) + 1
    spread = parts.repartition(F.xxhash64("row", "n"))
    found = spread.mapInArrow(_fragments(ranks, model), FRAGMENT)

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_table([_fragment_row(*_joined(table))], FRAGMENT)])

    def finish(table: pa.Table) -> pa.Table:
        _, doc, _, exact, n_a, n_b, part = _joined(table)
        groups = close(part.head) + part.closed if exact else None
        return pa.Table.from_batches([_table([_aligned_row(doc, n_a, n_b, groups, keep_groups)], ALIGNED)])

    while most > FAN_IN:
        found = found.groupBy("row", F.floor(F.col("n") / FAN_IN)).applyInArrow(join, FRAGMENT)
        most = -(-most // FAN_IN)
    return found.groupBy("row").applyInArrow(finish, ALIGNED)


def align(docs: DataFrame, ranks: bytes, model: bytes, range_chars: int = RANGE_CHARS, keep_groups: bool = True,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level (A) and a SentencePiece tokeniser (B) over a space and each text.

    One row per document: ``doc_id, n_a, n_b, n_groups, n_links`` (overlapping pairs of tokens),
    ``groups_sha256``, ``groups`` as ``a1,a2|b1;a3|b2,b3`` (null without ``keep_groups``), and the distinct id
    pairs that overlap, with their numbers, as ``pairs`` and ``times``.  Special tokens' names are plain text.

    A null or empty text, or one that B's tokens do not spell exactly, has no tokens: zeros and empty texts.
    Repeated rows give equal results; a null id stays null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    short = texts.where(~long).mapInArrow(_align_short(ranks, model, keep_groups), ALIGNED)
    return short.unionByName(_align_long(texts.where(long), ranks, model, range_chars, keep_groups))


def alignment_scores(docs: DataFrame, ranks: bytes, model: bytes, **options) -> DataFrame:
    """How common each document's token pairs are in all documents.

    A pair's count is the number of documents in which its tokens overlap.  Adds to the numbers of ``align``:
    ``n_best``, overlaps whose pair has the highest count of all pairs with its A token (ties included), and
    ``count_sum``, the counts summed over all overlaps.
    """
    found = align(docs, ranks, model, keep_groups=False, **options).drop("groups")
    rows = saved(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    top = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))  # as many rows as B has tokens at most
    counts = saved(pairs.withColumn("best", F.col("docs") == top), "pair_counts")
    n_pairs, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("docs"), F.lit(0))).first()
    # fewer than FREQUENT_PAIRS pairs can have more than this share of all counts, so they may be broadcast;
    # the others are too rare to make a hot key
    frequent = F.col("docs") > total // FREQUENT_PAIRS
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    common = F.broadcast(counts.where(frequent))
    scored = links.join(common, "pair")
    if counts.where(frequent).count() < n_pairs:
        scored = scored.unionByName(links.join(common, "pair", "left_anti").join(counts.where(~frequent), "pair"))
    sums = scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
