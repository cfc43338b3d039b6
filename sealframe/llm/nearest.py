"""Nearest neighbours by inner product, as a block matrix join on quantised vectors.

Queries and candidates are packed into blocks and every pair of blocks is one tile.  A tile multiplies
int8 codes, bounds what the rounding can have changed, and recomputes in double precision only the
pairs that may still be among a query's nearest.  The results are therefore exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import saved, slices

QUERY_ROWS, CANDIDATE_ROWS, TILES_PER_TASK, HELD_QUERIES = 512, 4096, 8, 50_000


def blocks(vectors: DataFrame, id_col: str, vector_col: str, rows: int) -> DataFrame:
    """Usable vectors packed into blocks of one dimension: ``dim``, ``ids`` and ``data`` as raw numbers."""
    def packed(dim: int, held: list) -> pa.RecordBatch:
        ids, data = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array([dim], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
             pa.array([np.array(data, "<f8").tobytes()], pa.binary())], names=["dim", "ids", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in slices(batches):
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.array([] if not vector.is_valid else vector.values.to_numpy(zero_copy_only=False), "<f8")
                if key is None or not np.isfinite(values).all() or not values.any():
                    continue
                group = held.setdefault(len(values), [])
                group.append((key, values))
                if len(group) == rows:
                    yield packed(len(values), held.pop(len(values)))
        for dim, group in held.items():
            yield packed(dim, group)

    return vectors.select(F.col(id_col).cast("bigint"), F.col(vector_col)).mapInArrow(
        pack, "dim int, ids binary, data binary")


class Codes:
    """A block's vectors, their int8 codes, and the norms that bound the rounding."""

    def __init__(self, ids: bytes, data: bytes, dim: int):
        self.ids = np.frombuffer(ids, "<i8")
        self.data = np.frombuffer(data, "<f8").reshape(-1, dim)
        self.scale = np.abs(self.data).max(1) / 127
        self.codes = np.rint(self.data / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.norm = np.linalg.norm(self.data, axis=1)
        self.rounded_norm = np.linalg.norm(rounded, axis=1)
        self.rest = np.linalg.norm(self.data - rounded, axis=1)

    def products(self, other: "Codes") -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products with ``other`` and how far each can be off."""
        dots = np.zeros((len(self.ids), len(other.ids)))
        for at in range(0, self.codes.shape[1], 1024):  # sums of 1,024 int8 products are exact in single precision
            dots += self.codes[:, at:at + 1024].astype("f4") @ other.codes[:, at:at + 1024].astype("f4").T
        off = np.outer(self.rest, other.norm) + np.outer(self.rounded_norm, other.rest)
        return dots * np.outer(self.scale, other.scale), off * (1 + 1e-9) + 1e-12


def _tiles(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}  # per query a heap of (score, -id), worst first

        def flush() -> pa.RecordBatch:
            rows = [(q, -n, s) for q, heap in best.items() for s, n in heap]
            best.clear()
            q, c, s = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(c, pa.int64()), pa.array(s, pa.float64())],
                                              names=["query_id", "vec_id", "score"])

        for batch in slices(batches, 1):
            row = {name: batch.column(n)[0].as_py() for n, name in enumerate(batch.schema.names)}
            queries = Codes(row["q_ids"], row["q_data"], row["dim"])
            others = Codes(row["ids"], row["data"], row["dim"])
            dots, off = queries.products(others)
            own = queries.ids[:, None] == others.ids[None, :]
            least = np.where(own, -np.inf, dots - off)
            most = np.where(own, -np.inf, dots + off)
            kth = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(least), -np.inf)
            for n, query in enumerate(queries.ids.tolist()):
                heap = best.setdefault(query, [])
                floor = max(kth[n], heap[0][0] if len(heap) == k else -np.inf)
                chosen = np.flatnonzero((most[n] >= floor) & ~own[n])
                scores = np.einsum("ij,j->i", others.data[chosen], queries.data[n])
                for pair in zip(scores.tolist(), (-others.ids[chosen]).tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, pair)
                    elif pair > heap[0]:
                        heapq.heapreplace(heap, pair)
            if len(best) > HELD_QUERIES:
                yield flush()
        yield flush()

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, ties to the smaller id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  A query is not its own neighbour.
    Rows without an id and vectors that are null, empty, zero or hold null or non-finite numbers take no part,
    and vectors only meet those of their own length.  Ids should be distinct; of rows repeated in full
    each copy takes a rank.  Other columns are ignored; without queries or candidates no row is returned.
    """
    left = saved(blocks(queries, id_col, vector_col, QUERY_ROWS), "query_blocks")
    right = saved(blocks(vectors, id_col, vector_col, CANDIDATE_ROWS), "candidate_blocks")
    rows, columns = max(1, left.count()), max(1, right.count())
    tasks = max(1, rows * columns // TILES_PER_TASK)
    across = min(columns, math.ceil(math.sqrt(tasks * columns / rows)))
    down = min(rows, math.ceil(tasks / across))
    # each query block goes to one strip of every column of tasks, each candidate block to one column of every strip
    strip = F.pmod(F.xxhash64("ids"), F.lit(down)).cast("int")
    column = F.pmod(F.xxhash64("ids"), F.lit(across)).cast("int")
    q = left.select("dim", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), strip.alias("strip"),
                    F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"))
    c = right.select("dim", "ids", "data", column.alias("column"),
                     F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("strip"))
    tiles = q.join(c.hint("shuffle_hash"), ["dim", "strip", "column"])
    partial = tiles.select("dim", "q_ids", "q_data", "ids", "data").mapInArrow(
        _tiles(k), "query_id bigint, vec_id bigint, score double")

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        top = heapq.nsmallest(k, zip(-found["score"], found["vec_id"]))
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "rank": np.arange(1, len(top) + 1, dtype="int32"),
                             "vec_id": [i for _, i in top], "score": [-s for s, _ in top]})

    return partial.groupBy("query_id").applyInPandas(merge, "query_id bigint, rank int, vec_id bigint, score double")
