"""Fill-in-the-middle training texts: a document cut in three and put in another order.

A text may be cut after any of its tokens.  The places where that is possible are kept as a compressed
set of offsets in containers of 65,536 places each, held as a sorted array, a bitmap or runs, whichever
is smallest.  The containers' cumulative cardinalities lead straight to the k-th place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


class BoundarySet:
    """A set of text offsets that finds its k-th smallest member without being unpacked."""

    def __init__(self, blocks: Iterator[np.ndarray]):
        """``blocks`` are boolean masks of ``SPAN`` offsets each, the last one possibly shorter."""
        self.containers = [self._container(mask) for mask in blocks]
        self.before = np.cumsum([0, *(size for size, _, _ in self.containers)])

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(mask: np.ndarray) -> tuple[int, str, tuple[np.ndarray, ...]]:
        members = np.flatnonzero(mask)
        starts = np.flatnonzero(np.diff(members, prepend=-2) != 1)
        if 4 * len(starts) < min(2 * len(members), BITMAP_BYTES):
            return len(members), "runs", (members[starts].astype(np.uint16), starts.astype(np.uint16))
        if 2 * len(members) <= BITMAP_BYTES:
            return len(members), "array", (members.astype(np.uint16),)
        return len(members), "bitmap", (np.packbits(mask, bitorder="little"),)

    def select(self, k: int) -> int:
        """The member that has exactly ``k`` smaller ones."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        _, kind, data = self.containers[at]
        k -= int(self.before[at])
        if kind == "array":
            low = int(data[0][k])
        elif kind == "runs":
            firsts, ranks = data
            run = int(np.searchsorted(ranks, k, side="right")) - 1
            low = int(firsts[run]) + k - int(ranks[run])
        else:
            ranks = np.cumsum(np.bitwise_count(data[0]), dtype=np.int64)
            byte = int(np.searchsorted(ranks, k, side="right"))
            bits = np.flatnonzero(np.unpackbits(data[0][byte:byte + 1], bitorder="little"))
            low = 8 * byte + int(bits[k - (int(ranks[byte - 1]) if byte else 0)])
        return at * SPAN + low


def cut_places(text: str) -> BoundarySet:
    """Offsets in code points at which ``text`` may be cut: its start, and the end of every token.

    A token is a run of the letters A to Z in either case, or any other single character.
    """
    def blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(text) + 1, SPAN):
            # one character on either side tells whether a letter run goes on across the block's edges
            part = text[max(start - 1, 0):start + SPAN]
            codes = np.frombuffer(part.encode("utf-32-le"), "<u4")
            letter = (codes | 32) - np.uint32(97) < 26
            inner = ~(letter[:-1] & letter[1:])
            first = [True] if start == 0 else []
            last = [True] if start + SPAN > len(text) and len(text) else []
            yield np.concatenate([np.array(first, bool), inner, np.array(last, bool)])

    return BoundarySet(blocks())


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of tokens, and the offsets of two cuts picked by two random numbers."""
    found = []
    for value, *picks in zip(text, one.to_pylist(), other.to_pylist()):
        places = cut_places(value.as_py() or "")
        low, high = sorted(pick % len(places) for pick in picks)
        found.append((len(places) - 1, places.select(low), places.select(high)))
    n, first, second = (pa.array(column, pa.int64()) for column in (zip(*found) if found else ([], [], [])))
    return pa.StructArray.from_arrays([n, first, second], names=["n", "first", "second"])


def fill_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange each text as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

    The cuts and the form follow from ``seed`` and the document's id alone, so a rerun gives the same texts
    and another seed gives other ones.  ``plain_percent`` of the texts stay as they are, and so do empty ones
    and those that contain a marker; ``spm_percent`` of the others take the form ``spm``.

    Returns ``doc_id, n`` (tokens), ``form, prefix_chars, middle_chars`` (null if plain) and ``output``.
    A null text counts as empty and a null id as an empty one; repeated rows give equal results, and other
    columns are ignored.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    picks = [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[p.alias(f"pick{n}") for n, p in enumerate(picks)])
    text, prefix, suffix = F.col("text"), F.col("cuts.first"), F.col("cuts.second")
    plain = (text == "") | (F.col("pick2") % 100 >= 100 - plain_percent)
    for marker in MARKERS:
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(F.col("pick3") % 100 < spm_percent, "spm").otherwise("psm")
    cut = rows.withColumn("cuts", _cuts("text", "pick0", "pick1")).withColumn("form", form)
    p, s, m = map(F.lit, MARKERS)
    start, end = F.substring(text, F.lit(1), prefix), F.substring(text, suffix + 1, F.length(text))
    middle = F.substring(text, prefix + 1, suffix - prefix)
    output = (F.when(F.col("form") == "psm", F.concat(p, start, s, end, m, middle))
              .when(F.col("form") == "spm", F.concat(s, end, p, start, m, middle)).otherwise(text))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cuts.n").alias("n"), "form", F.when(moved, prefix).alias("prefix_chars"),
                      F.when(moved, suffix - prefix).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a text of ``fill_middle`` and its form."""
    def after(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, -1)

    def upto(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, 1)

    p, s, m = MARKERS
    psm = F.concat(upto(after(output, p), s), after(output, m), upto(after(output, s), m))
    spm = F.concat(upto(after(output, p), m), after(output, m), upto(after(output, s), p))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_middle_digests(docs: DataFrame, **options) -> DataFrame:
    """``fill_middle`` with SHA-256 digests of each output and of the text rebuilt from it, instead of the texts."""
    made = fill_middle(docs, **options)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
