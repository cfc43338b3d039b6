"""LibSVM lines parsed into a labelled sparse feature matrix, over Arrow batches.

A line is a numeric label followed by ``index:value`` tokens separated by
spaces or tabs.  Lines blank after trimming spaces and tabs are dropped; the
rest are numbered ``row_no`` from 1 per file.  Any bad token (non-numeric
label, negative or non-integer index, non-finite value) rejects the line.  A
repeated index keeps its last value; an absent index means missing, not zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sealframe.operators.numbering import number_lines

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BLANK = r"^[ \t]*$"
MATRIX_COLUMNS = ["owner", "file_name", "row_no", "label", "features"]
# a whole line: a label, then index:value tokens, separated by spaces or tabs; a line end may be left on it
_LINE = f"^[ \\t]*{_NUM}(?:[ \\t]+[0-9]+:{_NUM})*[ \\t]*(?:\\r\\n|\\r|\\n)?$"
_BETWEEN = np.isin(np.arange(256), list(b" \t:\r\n"))
PARSED = [T.StructField("ok", T.BooleanType()), T.StructField("label", T.FloatType()),
          T.StructField("features", T.MapType(T.IntegerType(), T.FloatType()))]
MAX_INDEX = (1 << 31) - 1
BATCH_LINES = 1024  # lines are cut up so many at a time, since wide ones take many times their text in memory


def _tokens(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The numbers in well-formed lines, and which of them is the first of each line."""
    _, offsets, data = lines.buffers()
    starts = np.frombuffer(offsets, np.int32)[lines.offset:lines.offset + len(lines) + 1]
    text = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]]
    starts = starts[:-1] - starts[0]
    inside = ~_BETWEEN[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts] = inside[starts]
    at = np.flatnonzero(begins)
    ends = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, np.int32(inside.sum())).astype(np.int32)
    return (pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(text[inside])), np.searchsorted(at, starts))


def _parsed(lines: pa.Array) -> list[pa.Array]:
    """Columns ``ok``, ``label`` and ``features`` of some lines."""
    shaped = np.asarray(pc.match_substring_regex(lines, _LINE).fill_null(False))
    ok, labels, sizes = shaped.copy(), np.zeros(len(lines), np.float32), np.zeros(len(lines), np.int64)
    keys, values = np.zeros(0, np.int32), np.zeros(0, np.float32)
    if shaped.any():
        tokens, first = _tokens(lines.filter(pa.array(shaped)))
        entries = np.delete(np.arange(len(tokens)), first)
        labels[shaped] = tokens.take(pa.array(first)).cast(pa.float32())
        row = np.repeat(np.flatnonzero(shaped), np.diff(np.append(first, len(tokens))) // 2)
        keys = np.asarray(tokens.take(pa.array(entries[::2])).cast(pa.float64()))  # takes numbers of any length
        values = np.asarray(tokens.take(pa.array(entries[1::2])).cast(pa.float32()))
        ok &= np.isfinite(labels)
        ok[row[(keys > MAX_INDEX) | ~np.isfinite(values)]] = False
        row, keys, values = (a[ok[row]] for a in (row, keys, values))
        if ((np.diff(row) == 0) & (np.diff(keys) <= 0)).any():
            order = np.lexsort((keys, row))  # keeps the order of equal indices
            row, keys, values = row[order], keys[order], values[order]
            last = np.append((np.diff(row) != 0) | (np.diff(keys) != 0), True)
            row, keys, values = row[last], keys[last], values[last]
        sizes = np.bincount(row, minlength=len(lines))
    rejected = pa.array(~ok)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return [pa.array(ok), pa.array(labels, mask=~ok),
            pa.MapArray.from_arrays(pa.array(offsets), pa.array(keys.astype(np.int32)), pa.array(values), mask=rejected)]


def parse_libsvm(numbered: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``ok``, ``label`` (float) and ``features`` (map<int,float>) to numbered lines.

    The numbers of many lines are found and converted together.  A repeated index keeps its last value, and
    entries are sorted by index unless they already rise.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BATCH_LINES) for at in range(0, batch.num_rows, BATCH_LINES)):
                yield pa.RecordBatch.from_arrays([*part.columns, *_parsed(part.column(text_col))],
                                                 names=[*part.schema.names, *(f.name for f in PARSED)])

    return numbered.mapInArrow(split, T.StructType([*numbered.schema.fields, *PARSED]))


def libsvm_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(owner, file_name, line_no, line) rows -> every non-blank line numbered and parsed."""
    keep = keep or ["owner"]
    numbered = number_lines(lines, blank=BLANK, keep=["line", *keep]).withColumnRenamed("idx", "row_no")
    return parse_libsvm(numbered)


def libsvm_matrix(lines: DataFrame) -> DataFrame:
    """Accepted rows only: owner, file_name, row_no, label, features."""
    return libsvm_rows(lines).where("ok").select(*MATRIX_COLUMNS)
