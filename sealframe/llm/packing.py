"""Packing tokenised documents into training sequences of a fixed length by hierarchical best fit.

Each partition packs its own pieces by best fit.  Sequences that come out nearly full are final; the
others travel on as single items, and ever fewer partitions pack those again until one holds them all
or a round no longer saves sequences.  A sequence never holds more pieces than tokens, so the lists of
pieces that travel are bounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import saved, slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
CUT_OFF = ".,:;!?*#$%&|"  # punctuation that ends a chunk and is tokenised on its own after a letter
CACHED_CHUNKS = 400_000
ROUND_ITEMS = 200_000


def chunk_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit integers.

    The tokeniser must drop white space and never join characters across it; then a text's ids are
    those of its chunks between spaces and line breaks, and each distinct chunk is encoded once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    class Chunks(dict):
        def __missing__(self, chunk: str) -> bytes:
            body = chunk.rstrip(CUT_OFF)
            # a letter whose lower case ends in an accent stays with the punctuation after it
            if len(body) < len(chunk) and body and body[-1].lower().isalpha():
                ids = self[body] + self[chunk[len(body):]]
            elif chunk.isascii() and chunk.isalpha():
                low = chunk.lower()
                ids = (self[low] if low != chunk else
                       np.array([t.id for t in tokenizer.model.tokenize(chunk)], "<u4").tobytes())
            else:
                ids = np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
            self[chunk] = ids
            return ids

    chunks = Chunks({"": b""})

    def encode(text: str) -> bytes:
        if len(chunks) > CACHED_CHUNKS:
            chunks.clear()
            chunks[""] = b""
        return b"".join(map(chunks.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and cut those longer than ``capacity``.

    One row per piece: document, piece number, tokens before it, length and the CRC-32 of its ids
    (``keep_ids`` adds the ids themselves).  Null and empty texts have one piece, the end id alone;
    repeated rows are packed as often as they occur; a null id stays null; other columns are ignored.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
    schema = PIECES + (", ids binary" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(tokenizer_json)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                for n, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part), part)[:6 if keep_ids else 5])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=names[:len(rows[0])])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item when items, largest first, go to the fullest bin that has room for them."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[item] = target
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins


def _pack_partition(capacity: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def packed():
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table.column("size").to_numpy()
            bins = best_fit(sizes, capacity)
            order = np.argsort(bins, kind="stable")
            lists = table.column("items").chunk(0).take(pa.array(order))
            members = np.bincount(bins[order], np.diff(lists.offsets.to_numpy())).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(members)]).astype(np.int32)
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.bincount(bins, sizes).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), lists.flatten())], names=["size", "items"])
            yield from slices([out], 10_000)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= ROUND_ITEMS:
                yield from packed()
                held, rows = [], 0
        if held:
            yield from packed()

    return pack


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece with its sequence and the tokens that precede it there."""
    for batch in batches:
        lists, sequence = batch.column("items"), batch.column("sequence_id").to_numpy()
        counts = np.diff(lists.offsets.to_numpy())
        items = lists.flatten()
        length = items.field("length").to_numpy()
        before = np.cumsum(length) - length
        first = np.cumsum(counts) - counts
        offset = before - np.repeat(before[first], counts) if len(length) else before
        names = [f.name for f in items.type]
        yield pa.RecordBatch.from_arrays(
            [*items.flatten(), pa.array(np.repeat(sequence, counts)), pa.array(offset)],
            names=[*names, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = 4096, nearly_full: float = 0.995, fan_in: int = 8) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens in as few sequences as hierarchical best fit finds.

    ``pieces`` has the columns of ``token_pieces``; the result adds ``sequence_id`` and ``offset``.
    An empty table gives an empty table.
    """
    columns = [c.split(" ")[0] for c in PIECES.split(", ")]
    items = pieces.select(F.col("length").alias("size"), F.array(F.struct(*columns)).alias("items"))
    schema = f"size bigint, items array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>"
    full = int(nearly_full * capacity)
    bins = saved(items.mapInArrow(_pack_partition(capacity), schema), "packed")
    parts = bins.select(F.spark_partition_id().alias("p")).distinct().count()
    final = bins.where(F.col("size") >= full)
    loose = bins.where(F.col("size") < full)
    count = loose.count()
    while count > 1 and parts > 1:
        least = -(-count // ROUND_ITEMS)
        parts = max(least, -(-parts // fan_in))
        first = F.col("items")[0]
        again = loose.repartition(parts, F.xxhash64(first["doc_id"], first["piece"], first["ids_crc32"]))
        bins = saved(again.mapInArrow(_pack_partition(capacity), schema), "packed")
        final = final.unionByName(bins.where(F.col("size") >= full))
        loose = bins.where(F.col("size") < full)
        before, count = count, loose.count()
        if parts == least and count > 0.99 * before:
            break
    placed = final.unionByName(loose).withColumn("sequence_id", F.monotonically_increasing_id())
    return placed.select("items", "sequence_id").mapInArrow(_place, f"{PIECES}, sequence_id bigint, offset bigint")


def sequences(pieces_with_ids: DataFrame, placed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence (``ids binary``), from pieces kept with their ids.

    Documents need distinct ids here, because pieces find their places by document and piece number.
    """
    rows = pieces_with_ids.select("doc_id", "piece", "ids").join(
        placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return rows.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda x: x["ids"]), "")).alias("ids"))
