"""Packing tokenised documents into windows of several lengths, so that short texts need no long context.

Each piece of text belongs to the shortest window that holds it.  Long windows are opened first, each by
a piece of its own tier, and their gaps are filled from the shorter tiers: with one or two pieces that fit
exactly if there are any, else with the longest that fits, and at the very end by cutting a piece.  So every
window comes out full.  A task keeps at most one unfinished window, and groups of those are joined until one is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealframe.llm import bpe
from sealframe.llm.common import broadcast_if_small, saved, slices

WINDOWS = (512, 1024, 2048)
END_OF_TEXT = {"<|endoftext|>": 50256}
POOL_TOKENS = 4_000_000  # a task packs the texts it reads in pools of this size
PLACED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, window int")
Piece = tuple[int | None, int, np.ndarray, int]  # document, tokens before it, ids, the document's tokens


class Pool:
    """Pieces by length, with bit sets of the lengths at hand: bit n, and bit ``longest - n`` in the mirrored one."""

    def __init__(self, longest: int):
        self.longest = longest
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.lengths = self.mirrored = 0

    def add(self, piece: Piece) -> None:
        n = len(piece[2])
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.mirrored |= 1 << (self.longest - n)

    def take(self, n: int) -> Piece:
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
            self.mirrored ^= 1 << (self.longest - n)
        return piece

    def top(self) -> int:
        """The length of the longest piece, 0 if there is none."""
        return max(self.lengths.bit_length() - 1, 0)

    def filler(self, gap: int) -> int:
        """The length to put into ``gap`` next: all of it, one of two that fill it, or the longest; 0 if none fits."""
        if self.lengths >> gap & 1:
            return gap
        pairs = self.lengths & (self.mirrored >> (self.longest - gap))
        if gap % 2 == 0 and len(self.by_length[gap // 2]) == 1:
            pairs &= ~(1 << gap // 2)
        fitting = pairs or self.lengths & ((1 << gap) - 1)
        return max(fitting.bit_length() - 1, 0)


def fill_windows(pieces: Iterable[Piece], windows: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows as (length, pieces); only the last one may have a gap, with length 0."""
    longest = max(windows)
    pool = Pool(longest)
    for doc, start, ids, total in pieces:
        whole = len(ids) - len(ids) % longest
        for at in range(0, whole, longest):
            yield longest, [(doc, start + at, ids[at:at + longest], total)]
        if whole < len(ids):
            pool.add((doc, start + whole, ids[whole:], total))
    tiers = sorted(windows, reverse=True)
    for window, shorter in zip(tiers, [*tiers[1:], 0]):
        while pool.top() > shorter:
            held, gap = [pool.take(pool.top())], window
            gap -= len(held[0][2])
            while gap and pool.lengths:
                n = pool.filler(gap)
                if n:
                    held.append(pool.take(n))
                else:
                    doc, start, ids, total = pool.take(pool.top())
                    held.append((doc, start, ids[:gap], total))
                    pool.add((doc, start + gap, ids[gap:], total))
                gap -= len(held[-1][2])
            yield (0 if gap else window), held


def _packer(read: Callable[[pa.RecordBatch], Iterator[Piece]], windows: tuple[int, ...], level: int) -> Callable:
    """Rows of one task or group to placed pieces; those of an unfinished window keep their ids for the next level."""
    def pack(batches: Iterable[pa.RecordBatch], group: int | None = None) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = level << 24 | (TaskContext.get().partitionId() if group is None else group)
        made = dict.fromkeys([0, *windows], 0)
        tiers = [0, *sorted(windows)]

        def placed(pool: list[Piece], last: bool) -> Iterator[pa.RecordBatch]:
            rows = []
            for window, held in fill_windows(pool, windows):
                if not window and not last:
                    pool[:] = held
                    break
                sequence, offset = (task << 3 | tiers.index(window)) << 30 | made[window], 0
                made[window] += 1
                for doc, start, ids, total in held:
                    raw = ids.tobytes()
                    rows.append((doc, start, len(ids), zlib.crc32(raw), total, sequence, offset, window, None if window else raw))
                    offset += len(ids)
            else:
                pool.clear()
            if rows:
                types = [pa.int64()] * 7 + [pa.int32(), pa.binary()]
                names = [c.split(" ")[0] for c in PLACED.split(", ")] + ["ids"]
                yield from slices([pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)], 10_000)

        pool, tokens = [], 0
        for batch in slices(batches):
            for piece in read(batch):
                pool.append(piece)
                tokens += len(piece[2])
                if tokens >= POOL_TOKENS:
                    yield from placed(pool, last=False)
                    tokens = sum(len(ids) for _, _, ids, _ in pool)
        yield from placed(pool, last=True)

    return pack


def _tokenised(ranks: bytes, end_id: int) -> Callable[[pa.RecordBatch], Iterator[Piece]]:
    encoders = []

    def read(batch: pa.RecordBatch) -> Iterator[Piece]:
        if not encoders:
            encoders.append(bpe.byte_level(ranks, END_OF_TEXT))
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encoders[0].encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
            yield doc, 0, ids, len(ids)

    return read


def _carried(batch: pa.RecordBatch) -> Iterator[Piece]:
    doc, start, total, ids = (batch.column(name).to_pylist() for name in ("doc_id", "start", "doc_tokens", "ids"))
    for d, s, t, raw in zip(doc, start, total, ids):
        yield d, s, np.frombuffer(raw, "<u4"), t


def _joiner(windows: tuple[int, ...], level: int) -> Callable:
    pack = _packer(_carried, windows, level)

    def join(key: tuple[pa.Scalar, ...], unfinished: pa.Table) -> pa.Table:
        return pa.Table.from_batches(pack(unfinished.to_batches(), key[0].as_py()))

    return join


def pack_tiers(docs: DataFrame, ranks: bytes, windows: tuple[int, ...] = WINDOWS, end_id: int = 1,
               step_tokens: int = 1 << 16, fan_in: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack all tokens into windows of the given lengths.

    One row per piece: ``doc_id, start`` (the document's tokens before it), ``length, ids_crc32, doc_tokens,
    sequence_id, offset`` there, ``window`` and ``step``.  All windows are full but one.  Training steps take
    ``step_tokens`` tokens in windows of one length each, so that all workers have equal work; only the last
    step of a length may be smaller.

    Null and empty texts have one token, the end id; repeated rows are packed as often as they occur; a null
    id stays null; other columns are ignored; an empty table gives an empty one.
    """
    schema = f"{PLACED}, ids binary"
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = saved(texts.mapInArrow(_packer(_tokenised(ranks, end_id), windows, 0), schema), "windows")
    full, level = rows.where("window > 0").drop("ids"), 1
    while True:
        rest = rows.where("window = 0")
        unfinished = rest.select("sequence_id").distinct().count()
        if unfinished <= 1:
            break
        group = F.pmod(F.xxhash64("sequence_id"), F.lit(-(-unfinished // fan_in)))
        rows = saved(rest.groupBy(group).applyInArrow(_joiner(windows, level), schema), "windows")
        full, level = full.unionByName(rows.where("window > 0").drop("ids")), level + 1
    last = F.lit(max(windows)).alias("window")
    return _with_steps(full.unionByName(rest.select(*[last if c == "window" else c for c in full.columns])), step_tokens)


def _with_steps(placed: DataFrame, step_tokens: int) -> DataFrame:
    """Number the windows of each length through all tasks and deal them into steps in that order."""
    task, number = F.shiftright("sequence_id", 30), F.col("sequence_id").bitwiseAND((1 << 30) - 1)
    counts = placed.where("offset = 0").groupBy("window", task.alias("task")).agg(F.count(F.lit(1)).alias("made"))
    earlier = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("window", "task", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    step = F.floor((F.col("before") + number) * F.col("window") / step_tokens).alias("step")
    found = placed.withColumn("task", task).join(broadcast_if_small(before), ["window", "task"])
    return found.select(*placed.columns, step)
