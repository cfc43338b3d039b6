"""Removing lines that repeat across a corpus exactly, with one character edited or with one word edited.

Equal lines meet through a hash and the earliest stays.  For lines one edit apart, the deletion
neighbourhood is searched in two steps, so that long lines do not emit a key per character or word: a
line first emits one key for each quarter left out, and only where another line shares such a key are all
deletions of one character or word of that quarter emitted, joined, and checked for their distance.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealframe.llm.common import broadcast_if_small, doc_key, saved, signed, slices

STRETCHES = 4
SHORTEST = 16  # shorter lines must be equal: there, one edit changes the meaning
FEWEST_WORDS = 8  # in lines of fewer words, another word makes another statement
PRIME, BASE = (1 << 61) - 1, 0x1B873593CC9E2D51 % ((1 << 61) - 1)
AT = ["_id", "_hash", "line"]


def normal(line: str) -> str:
    """A line as it is compared: lower case, one space between words."""
    return " ".join(line.lower().split())


def gaps(line: str, size: int, shortest: int, at: Callable[[int], int]) -> Iterator[tuple[int, str]]:
    """For each quarter of a line: a hash of what is left without it, and the quarter's text.

    The line has ``size`` characters or words, and number n begins at the offset ``at(n)``.  Two lines of at
    least ``shortest`` of them and one edit apart share a hash whose quarters hold the edit.  Quarters are
    counted from both ends and by a size rounded down to a multiple of ``shortest``; a line whose own size
    is such a multiple also emits the keys of a partner that is one shorter.
    """
    for total in {size // shortest * shortest, (size - 1) // shortest * shortest}:
        width = total // STRETCHES
        for n in range(STRETCHES) if total > 0 else ():
            start, end = at(n * width), at(size - (total - (n + 1) * width))
            left = f"{total} {n} {line[:start]}\n{line[end:]}"
            yield signed(xxhash.xxh3_64_intdigest(left, shortest)), line[start:end]


def all_gaps(line: str) -> Iterator[tuple[int, str, bool]]:
    """The gaps of a normal line in characters and in words, as far as it is long enough; True stands for words."""
    if len(line) >= SHORTEST:
        yield from ((*gap, False) for gap in gaps(line, len(line), SHORTEST, int))
    if (size := line.count(" ") + 1) >= FEWEST_WORDS:
        letters = list(accumulate(map(len, line.split(" ")), initial=0))
        yield from ((*gap, True) for gap in gaps(line, size, FEWEST_WORDS, lambda n: letters[n] + n))


def remainders(key: int, stretch: str, by_word: bool) -> Iterator[bytes]:
    """16-byte digests of the stretch behind ``key``: whole, then without each of its characters or words."""
    if not by_word:
        for cut in range(-1, len(stretch)):
            left = stretch if cut < 0 else stretch[:cut] + stretch[cut + 1:]
            yield xxhash.xxh3_128_digest(f"{key} {left}")
        return
    # polynomial hashes join in constant time, so that a long line costs one step per word
    hashes = [xxhash.xxh3_64_intdigest(word) % PRIME for word in stretch.split()]
    after, powers = [0], [1]
    for value in reversed(hashes):
        after.append((after[-1] + value * powers[-1]) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    yield struct.pack("<qq", key, after[-1])
    before = 0
    for n, value in enumerate(hashes, 1):
        yield struct.pack("<qq", key, (before * powers[len(hashes) - n] + after[len(hashes) - n]) % PRIME)
        before = (before * BASE + value) % PRIME


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, hashes, numbers, digests, keys = [], [], [], [], []
        for doc, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
            for n, line in enumerate((text or "").split("\n")):
                if line := normal(line):
                    ids.append(doc)
                    hashes.append(digest)
                    numbers.append(n)
                    digests.append(xxhash.xxh3_128_digest(line))
                    keys.append([k for k, *_ in all_gaps(line)])
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(numbers, pa.int32()),
             pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
            names=[*AT, "k1", "k2", "keys"])


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch behind each shared key, whole (position -1) and without each of its characters or words."""
    for batch in slices(batches, 64):
        rows, digests = [], []
        for doc, digest, text, shared in zip(*(c.to_pylist() for c in batch.columns)):
            wanted: dict[int, set[int]] = {}
            for hit in shared:
                wanted.setdefault(hit["line"], set()).add(hit["key"])
            lines = text.split("\n")
            for n, keys in wanted.items():
                for key, *stretch in all_gaps(normal(lines[n])):
                    if key in keys:
                        for cut, left in enumerate(remainders(key, *stretch), -1):
                            digests.append(left)
                            rows.append((doc, digest, n, cut))
        if rows:
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            doc, digest, n, cut = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(digest, pa.int64()), pa.array(n, pa.int32()),
                 pa.array(cut, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=[*AT, "cut", "v1", "v2"])


def _near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of distinct lines that lie one edit from an earlier line."""
    keyed = lines.select(*AT, F.explode("keys").alias("key"))
    shared = saved(keyed.groupBy("key").count().where("count > 1").select("key"), "shared_keys")
    hits = saved(keyed.join(broadcast_if_small(shared), "key").groupBy("_id", "_hash")
                 .agg(F.collect_list(F.struct("line", "key")).alias("shared")), "line_candidates")
    texts = docs.join(broadcast_if_small(hits, 100_000), ["_id", "_hash"]).dropDuplicates(["_id", "_hash"])
    cut = saved(texts.select("_id", "_hash", "_text", "shared").mapInArrow(
        _deletions, "_id bigint, _hash bigint, line int, cut int, v1 bigint, v2 bigint"), "deletions")
    equal = saved(cut.groupBy("v1", "v2").count().where("count > 1").select("v1", "v2"), "equal_remainders")
    cut = cut.join(broadcast_if_small(equal), ["v1", "v2"])
    # equal remainders: one substitution if both lack the character or word at the same position, one
    # insertion if one of them lacks none; any other pair is further apart.  Any number of lines may share a
    # remainder, so they are reduced to the earliest of each position before positions are compared.
    here, same, at = F.struct(*AT), Window.partitionBy("v1", "v2"), F.col("at")
    places = cut.groupBy("v1", "v2", "cut").agg(F.min(here).alias("at"))
    whole, lacking = (F.min(F.when(c, at)).over(same) for c in (F.col("cut") < 0, F.col("cut") >= 0))
    earliest = saved(places.select("v1", "v2", "cut", F.least(whole, F.when(F.col("cut") < 0, lacking).otherwise(at))
                                   .alias("earliest")), "earliest_neighbours")
    near = cut.join(broadcast_if_small(earliest), ["v1", "v2", "cut"]).where(F.col("earliest") < here)
    return near.select(*AT).distinct()


def _without_repeats(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """Texts with only their blank lines and those of the given numbers, and how many lines went.

    Few texts are Python strings at a time, so a batch takes little more memory than its input and output.
    """
    done = []
    for part in slices([pa.RecordBatch.from_arrays([texts, numbers], names=["text", "kept"])]):
        left, removed = [], []
        for text, kept in zip(*(c.to_pylist() for c in part.columns)):
            split, stay = [] if text is None else text.split("\n"), set(kept or ())
            lines = [line for n, line in enumerate(split) if n in stay or not line.strip()]
            left.append(None if text is None else "\n".join(lines))
            removed.append(len(split) - len(lines))
        done.append(pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"]))
    return pa.chunked_array(done, pa.struct({"text": pa.string(), "removed": pa.int32()})).combine_chunks()


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later repeats of lines cut out of the text, plus ``lines_removed``.

    A line goes if an earlier one, by document id and line number, equals it or lies one edit away, both
    compared without case and extra spaces.  An edit puts in, leaves out or changes one character, or one
    word if both lines have at least ``FEWEST_WORDS``.  Blank lines stay.  Null texts stay null and empty ones
    empty.  Rows without an id count as the earliest.  Rows equal in id and text are one document and
    get the same result.  A column already called ``lines_removed`` is replaced; others are untouched.
    """
    keyed = docs.select(*doc_key(id_col, text_col), F.col(text_col).alias("_text"))
    found = keyed.select("_id", "_hash", "_text").mapInArrow(
        _lines, "_id bigint, _hash bigint, line int, k1 bigint, k2 bigint, keys array<bigint>")
    first = found.groupBy("k1", "k2").agg(F.min(F.struct(*AT)).alias("at"), F.first("keys").alias("keys"))
    lines = saved(first.select("at.*", "keys"), "first_lines")
    near = saved(_near_repeats(keyed, lines), "near_lines")
    kept = (lines.select(*AT).join(near, AT, "left_anti").groupBy("_id", "_hash")
            .agg(F.collect_list("line").alias("_kept")))

    keep = F.arrow_udf(_without_repeats, "text string, removed int")
    # whole rows travel as one column, so that their names clash with none of the helper columns
    named = docs.select(F.struct("*").alias("_row"), *doc_key(id_col, text_col))
    joined = named.join(kept, ["_id", "_hash"], "left")
    done = joined.withColumn("_new", keep(F.col(f"_row.`{text_col}`"), F.col("_kept")))
    cols: list[Column] = [F.col("_new.text").alias(c) if c == text_col else F.col(f"_row.`{c}`")
                          for c in docs.columns if c != "lines_removed"]
    return done.select(*cols, F.col("_new.removed").alias("lines_removed"))
