"""What a block of rows can hold: each column's extremes, and Bloom filters of chosen columns.

Statistics answer only whether a block may hold a matching row.  They never rule out one that does.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Filter = tuple[str, str, Any]  # column, one of COMPARISONS, value (a list for "in")
COMPARISONS = ("=", "<", "<=", ">", ">=", "in")
TEXT = 64  # longer texts are cut in the statistics
BITS_PER_VALUE, HASHES = 10, 7
EPOCH = dt.date(1970, 1, 1)


def compared(column: Column, comparison: str, value: Any) -> Column:
    """The filter as a Spark condition."""
    if comparison == "in":
        return column.isin(list(value))
    return {"=": column == value, "<": column < value, "<=": column <= value, ">": column > value, ">=": column >= value}[comparison]


def _ordered(array: pa.Array) -> pa.Array | None:
    """Values as integers, floats or texts in the same order; None for types without statistics."""
    kind = array.type
    if pa.types.is_date32(kind):
        return array.cast(pa.int32())
    return array if pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_string(kind) else None


def _hashes(values: Sequence) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(repr(v)) for v in values], np.uint64)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def block_stats(batch: pa.RecordBatch, lookup: Sequence[str] = ()) -> bytes:
    """Extremes of every column as JSON, null where all values are null, and Bloom filters of the columns ``lookup``."""
    ends, blooms = {}, {}
    for name, array in zip(batch.schema.names, batch.columns):
        values = _ordered(array)
        if values is None:
            continue
        low, high = pc.min_max(values).as_py().values()
        if isinstance(low, str):
            low, high = low[:TEXT], high[:TEXT]
        if pa.types.is_floating(values.type) and pc.any(pc.is_nan(values)).as_py():
            low, high = None if low != low else low, np.inf  # not-a-number sorts last
            low = -np.inf if low is None else low
        ends[name] = None if low is None else [low, high]
        if name in lookup:
            found = _hashes(pc.unique(values.drop_null()).to_pylist())
            mask = np.zeros(8 * -(-max(len(found), 1) * BITS_PER_VALUE // 8), bool)
            mask[_places(found, len(mask))] = True
            blooms[name] = base64.b64encode(np.packbits(mask).tobytes()).decode()
    return json.dumps({"ends": ends, "blooms": blooms}).encode()


def possible(stats: bytes | None, filters: Sequence[Filter]) -> bool:
    """Whether a block with these statistics may hold a row that passes all ``filters``."""
    if stats is None:
        return True
    known = json.loads(stats)
    return all(_possible(known, *f) for f in filters)


def _possible(known: dict, column: str, comparison: str, value: Any) -> bool:
    if column not in known["ends"]:
        return True
    if known["ends"][column] is None:
        return False  # nothing but nulls, which pass no comparison
    low, high = known["ends"][column]

    def plain(v: Any) -> Any:
        return (v - EPOCH).days if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v

    values = [plain(v) for v in (value if comparison == "in" else [value]) if v is not None]
    if any(isinstance(v, str) != isinstance(low, str) or v != v or not isinstance(v, (int, float, str)) for v in values):
        return True  # Spark converts one side, or sorts not-a-number last
    if comparison in ("<", "<="):
        return any(low < v or comparison == "<=" and low == v for v in values)
    if comparison in (">", ">="):
        return any(high >= v[:TEXT] if isinstance(v, str) else high > v or comparison == ">=" and high == v for v in values)
    values = [v for v in values if low <= v and (v[:TEXT] if isinstance(v, str) else v) <= high]
    bloom = known["blooms"].get(column)
    # a float equal to a stored integer, or the other way round, has another text and so another hash
    if bloom is None or not values or any(type(v) is not type(low) or isinstance(v, float) for v in values):
        return bool(values)
    mask = np.unpackbits(np.frombuffer(base64.b64decode(bloom), np.uint8)).astype(bool)
    return bool(mask[_places(_hashes(values), len(mask))].all(axis=1).any())


def may_hold(filters: Sequence[Filter]) -> Callable[[Column], Column]:
    """``possible`` as a column function over opened statistics."""
    unknown = {c for _, c, _ in filters} - set(COMPARISONS)
    if unknown:
        raise ValueError(f"unknown comparison(s): {', '.join(sorted(unknown))}")

    def test(stats: pa.Array) -> pa.Array:
        return pa.array([possible(s, filters) for s in stats.to_pylist()], pa.bool_())

    test.__annotations__ = {"stats": pa.Array, "return": pa.Array}
    return F.arrow_udf(test, T.BooleanType())
