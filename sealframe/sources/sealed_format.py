"""Sealed tables as a Spark data source: ``spark.read.format("sealed").load(path)``.

``register_sealed_format`` gives a session the keys once; after that a table needs only its path.  Reading
and writing run in Python tasks, one per stored file, on any file system that Arrow knows.  Conditions on
the rows reach the reader, and blocks that can hold no match stay sealed.

Reading: options ``columns`` and ``owners`` (comma-separated) choose some of them.  Writing: mode
``append``, options ``owner`` (whose key seals the rows), ``lookup`` (columns searched for single values) and
``batch`` (a name under which these rows count once).  An unknown path starts a new table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, LessThanOrEqual, WriterCommitMessage)

from sealframe.functions.aes import open_bytes, seal_bytes
from sealframe.functions.keyring import BROADCAST_MAX_ROWS, Keyring
from sealframe.sources.block_stats import Filter, possible
from sealframe.sources.sealed_table import BLOCK_BYTES, OWNER, WRITE, Headers, TamperError, _packer, counted_headers, header_text, new_write
from sealframe.workspace import local_path

PUSHED = {EqualTo: "=", LessThan: "<", LessThanOrEqual: "<=", GreaterThan: ">", GreaterThanOrEqual: ">=", In: "in"}
STORED = pa.schema([("block_id", pa.int64()), ("n_rows", pa.int32()), ("stats", pa.binary()), ("ct", pa.binary())])
MANIFEST = pa.schema([(WRITE, pa.string()), (OWNER, pa.string()), ("kind", pa.string()), ("part", pa.int32()), ("ct", pa.binary())])
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")  # characters that Spark writes as %XX in folder names


def folder_value(text: str) -> str:
    return ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", text)


def value_of_folder(name: str) -> str:
    return re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), name)


class SealedFolder:
    """The files of one sealed table, and the keys at hand."""

    def __init__(self, path: str, keys: dict[str, bytes]):
        self.path, self.keys = path, keys

    def place(self) -> tuple[pa.fs.FileSystem, str]:
        return pa.fs.FileSystem.from_uri(local_path(self.path))

    def files(self, part: str) -> list[pa.fs.FileInfo]:
        fs, base = self.place()
        found = fs.get_file_info(pa.fs.FileSelector(f"{base}/{part}", allow_not_found=True, recursive=True))
        return [f for f in found if f.is_file and f.base_name[0] not in "._"]

    def manifest(self, owners: list[str] | None = None, known_only: bool = False) -> tuple[Headers, dict[tuple[str, str, int], int]]:
        """Headers of writes that count, and the number of blocks by write, owner and part."""
        fs, _ = self.place()
        rows = [r for f in self.files("_manifest") for r in pq.ParquetFile(fs.open_input_file(f.path)).read().to_pylist()]
        rows = [r for r in rows if owners is None or r[OWNER] in owners]
        missing = {*(owners or []), *(r[OWNER] for r in rows)} - set(self.keys)
        if missing and not known_only:
            raise PermissionError(f"no usable key for owner(s): {', '.join(sorted(missing))}")

        def body(r: dict) -> dict:
            part = "" if r["part"] is None else r["part"]
            return json.loads(open_bytes(r["ct"], self.keys[r[OWNER]], f"manifest:{r[WRITE]}:{r[OWNER]}:{r['kind']}:{part}"))

        rows = [r for r in rows if r[OWNER] in self.keys]
        headers = counted_headers({(r[WRITE], r[OWNER]): body(r) for r in rows if r["kind"] == "header"}, self.path)
        parts = {(r[WRITE], r[OWNER], r["part"]): body(r)["blocks"] for r in rows
                 if r["kind"] == "part" and (r[WRITE], r[OWNER]) in headers}
        return headers, parts


@dataclass
class SealedFile(InputPartition):
    path: str
    write: str
    owner: str


class SealedReader(DataSourceReader):
    def __init__(self, folder: SealedFolder, columns: list[str], owners: list[str] | None):
        self.folder, self.columns, self.owners = folder, columns, owners
        self.filters: list[Filter] = []
        self.padding: str | None = None

    def pushFilters(self, filters):
        """Use what statistics can answer; Spark still tests every row."""
        self.filters = [(f.attribute[0], PUSHED[type(f)], list(f.value) if isinstance(f, In) else f.value)
                        for f in filters if type(f) in PUSHED and len(f.attribute) == 1]
        return filters

    def partitions(self) -> list[InputPartition]:
        """One per stored file, after comparing the block ids in the files' footers with the manifest."""
        headers, parts = self.folder.manifest(self.owners)
        self.padding = next(iter(headers.values()))["padding"]
        fs, _ = self.folder.place()
        files, spans = [], {}
        for info in self.folder.files("data"):
            folders = dict(part.split("=", 1) for part in info.path.split("/") if "=" in part)
            write, owner = folders[WRITE], value_of_folder(folders[OWNER])
            if (write, owner) not in headers:
                continue
            files.append(SealedFile(info.path, write, owner))
            footer = pq.read_metadata(fs.open_input_file(info.path))
            at = footer.schema.names.index("block_id")
            for group in map(footer.row_group, range(footer.num_row_groups)):
                ids = group.column(at).statistics
                if ids.min >> 32 != ids.max >> 32:
                    raise TamperError(f"{info.path} mixes blocks of several parts")
                spans.setdefault((write, owner, ids.min >> 32), []).append((ids.min & 0xFFFFFFFF, ids.max & 0xFFFFFFFF, group.num_rows))
        for key in {*parts, *spans}:
            following = 0
            for low, high, rows in sorted(spans.get(key, [])):
                if low != following or high - low + 1 != rows:
                    break
                following = high + 1
            if following != parts.get(key) or following != sum(rows for *_, rows in spans.get(key, [])):
                raise TamperError(f"part {key[2]} of {key[1]} in {self.folder.path} does not match the manifest")
        return files

    def read(self, partition: SealedFile) -> Iterator[pa.RecordBatch]:
        fs, _ = self.folder.place()
        key, file = self.folder.keys[partition.owner], pq.ParquetFile(fs.open_input_file(partition.path))
        before = -1
        for group in range(file.num_row_groups):
            places = file.read_row_group(group, columns=["block_id", "n_rows", "stats"]).to_pylist()
            names = [f"{partition.write}:{partition.owner}:{p['block_id']}:{p['n_rows']}" for p in places]
            for p in places:
                if p["block_id"] <= before:
                    raise TamperError(f"{partition.path} has blocks out of order")
                before = p["block_id"]
            held = [p["stats"] is None or possible(open_bytes(p["stats"], key, f"{name}:stats"), self.filters)
                    for p, name in zip(places, names)]
            if not any(held):
                continue
            at = 0
            for batch in file.iter_batches(16, row_groups=[group], columns=["ct"]):
                for ct in batch.column(0):
                    if held[at]:
                        yield from self._rows(open_bytes(ct.as_py(), key, names[at]))
                    at += 1

    def _rows(self, payload: bytes) -> Iterator[pa.RecordBatch]:
        with pa.ipc.open_stream(payload) as stream:
            for batch in stream:
                if self.padding is not None:
                    batch = batch.filter(pa.compute.invert(pa.compute.fill_null(batch.column(self.padding), False)))
                yield batch.select(self.columns)


@dataclass
class SealedRows(WriterCommitMessage):
    part: int
    blocks: int = 0
    rows: int = 0
    file: str = ""


class SealedWriter(DataSourceArrowWriter):
    def __init__(self, folder: SealedFolder, schema: T.StructType, owner: str, lookup: tuple[str, ...], batch: str | None):
        self.folder, self.schema, self.owner, self.lookup, self.batch = folder, schema, owner, lookup, batch
        self.id = new_write()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> SealedRows:
        from pyspark import TaskContext

        def owned() -> Iterator[pa.RecordBatch]:
            for rows in iterator:
                yield rows.append_column(OWNER, pa.array([self.owner] * rows.num_rows, pa.string()))

        fs, base = self.folder.place()
        part, key, names = TaskContext.get().partitionId(), self.folder.keys[self.owner], self.schema.names
        folder = f"{base}/data/{WRITE}={self.id}/{OWNER}={folder_value(self.owner)}"
        done, file, writer = SealedRows(part), None, None
        for block in _packer(names, names, BLOCK_BYTES, self.lookup)(owned()):
            (r,) = block.to_pylist()
            place = f"{self.id}:{self.owner}:{r['block_id']}:{r['n_rows']}"
            row = {"block_id": r["block_id"], "n_rows": r["n_rows"], "stats": seal_bytes(r["stats"], key, f"{place}:stats"),
                   "ct": seal_bytes(r["payload"], key, place)}
            if writer is None:
                fs.create_dir(folder)
                # hidden until the commit: other attempts of this task may have left files too
                done.file = f"{folder}/_part-{part:05d}-{uuid.uuid4().hex}.parquet"
                file = fs.open_output_stream(done.file)
                writer = pq.ParquetWriter(file, STORED)
            writer.write_batch(pa.RecordBatch.from_pylist([row], STORED))
            done.blocks, done.rows = done.blocks + 1, done.rows + r["n_rows"]
        if writer is not None:
            writer.close()
            file.close()
        return done

    def commit(self, messages: list[SealedRows | None]) -> None:
        """Show the files of the attempts that count, then the manifest, which is renamed so that it is there whole or not at all."""
        headers, _ = self.folder.manifest(known_only=True)
        done = [m for m in messages if m is not None and m.blocks]
        bodies = [("header", None, header_text(self.owner, sum(m.rows for m in done), self.schema, None, self.batch, headers))]
        bodies += [("part", m.part, json.dumps({"blocks": m.blocks, "rows": m.rows})) for m in done]
        key = self.folder.keys[self.owner]
        rows = [{WRITE: self.id, OWNER: self.owner, "kind": kind, "part": part, "ct": seal_bytes(
            body.encode(), key, f"manifest:{self.id}:{self.owner}:{kind}:{'' if part is None else part}")} for kind, part, body in bodies]
        fs, base = self.folder.place()
        for m in done:
            fs.move(m.file, m.file.replace("/_part-", "/part-"))
        fs.create_dir(f"{base}/_manifest")
        name = f"part-{uuid.uuid4().hex}.parquet"
        with fs.open_output_stream(f"{base}/_manifest/_{name}") as file:
            pq.write_table(pa.Table.from_pylist(rows, MANIFEST), file)
        fs.move(f"{base}/_manifest/_{name}", f"{base}/_manifest/{name}")

    def abort(self, messages: list[SealedRows | None]) -> None:
        """Nothing to undo: files that no manifest names are never read."""


def register_sealed_format(spark: SparkSession, ring: Keyring, name: str = "sealed") -> None:
    """Let the session read and write sealed tables by format name, with the keys of ``ring``.

    Keys travel to tasks inside the format's code, never as options, which query plans show.
    """
    if ring.rows > BROADCAST_MAX_ROWS:
        raise ValueError("the keyring is too large to be sent to every task; restrict it to the owners needed")
    keys = {r["_key_owner"]: bytes(r["_key"]) for r in ring.df.collect()}

    class SealedFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def _listed(self, option: str) -> list[str] | None:
            return self.options[option].split(",") if self.options.get(option) else None

        def _folder(self) -> SealedFolder:
            return SealedFolder(self.options["path"], keys)

        def schema(self) -> T.StructType:
            headers, _ = self._folder().manifest(self._listed("owners"))
            if not headers:
                raise TamperError(f"{self.options['path']} has no readable manifest")
            whole = T.StructType.fromJson(json.loads(next(iter(headers.values()))["schema"]))
            return T.StructType([whole[c] for c in self._listed("columns") or whole.names])

        def reader(self, schema: T.StructType) -> SealedReader:
            return SealedReader(self._folder(), schema.names, self._listed("owners"))

        def writer(self, schema: T.StructType, overwrite: bool) -> SealedWriter:
            if overwrite:
                raise ValueError("sealed tables are appended to; write a new version to a new path")
            owner, folder, batch = self.options.get("owner"), self._folder(), self.options.get("batch")
            if owner not in keys:
                raise PermissionError(f"no usable key for owner {owner}")
            for h in folder.manifest(known_only=True)[0].values():
                if T.StructType.fromJson(json.loads(h["schema"])).simpleString() != schema.simpleString():
                    raise ValueError(f"rows of {schema.simpleString()} do not fit the sealed table")
            return SealedWriter(folder, schema, owner, tuple(self._listed("lookup") or ()), batch)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SealedFormat)
