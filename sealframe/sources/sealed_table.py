"""Sealed tables: typed rows packed into encrypted, position-bound blocks.

Layout of a sealed table at ``path``::

    data/_write=<id>/_owner=<owner>/part-*.parquet   (block_id, n_rows, stats, ct)
    _manifest/part-*.parquet                         (_write, _owner, kind, part, ct), one file per write, written last

A block is one zstd-compressed Arrow IPC stream of about ``block_bytes`` of rows,
packed inside the writing task (no shuffle) and encrypted in the JVM under the
owner's key.  ``block_id`` is the task's partition id in the high 32 bits and a
sequence number in the low bits, so blocks keep the input order.  A block's AAD
is ``write:owner:block_id:n_rows``; a block moved to another table, write or
position, or with a changed row count, does not open.  ``stats``, sealed too,
tells which values a block can hold, so that a selective reader leaves others sealed.

The manifest is sealed as well: per write and owner one ``header`` row (schema,
padding column, total rows, place among the writes) and one ``part`` row per
written partition (block count and rows).  A write counts once its manifest file
is there, so a broken-off one leaves nothing behind that is ever read.  Each
header names the writes before it: removing one makes opening fail.  Opening
checks the stored blocks against the manifest and refuses a table with missing,
repeated, reordered or foreign blocks; altered blocks fail authentication while
rows are decoded.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sealframe.functions.crypto import open_sealed, seal, try_open
from sealframe.functions.keyring import Keyring
from sealframe.sources.block_stats import Filter, block_stats, compared, may_hold
from sealframe.sources.tables import exists
from sealframe.workspace import new_run_dir

FORMAT_VERSION = 2
BLOCK_BYTES = 1 << 20
PUSHED_BLOCKS = 1000
OWNER = "_owner"
WRITE = "_write"
BLOCK_SCHEMA = T.StructType([
    T.StructField(OWNER, T.StringType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("stats", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])
# stored rows; the schemas are fixed, so an empty table (no part files) still reads
STORED_SCHEMA = f"{WRITE} string, {OWNER} string, block_id bigint, n_rows int, stats binary, ct binary"
MANIFEST_SCHEMA = f"{WRITE} string, {OWNER} string, kind string, part int, ct binary"
Headers = dict[tuple[str, str], dict]  # by write and owner


class TamperError(RuntimeError):
    """A sealed table does not match its manifest."""


# ---------------------------------------------------------------- packing

def _ipc_bytes(batch: pa.RecordBatch) -> bytes:
    sink = io.BytesIO()
    opts = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=opts) as w:
        w.write_batch(batch)
    return sink.getvalue()


def _packer(columns: list[str], names: list[str], block_bytes: int, lookup: tuple[str, ...] | None = None):
    """mapInArrow function: rows of one task -> blocks per owner, in row order.

    Rows arrive under positional names; blocks store the table's real names.  Blocks get statistics
    unless ``lookup`` is None; the columns it names also get Bloom filters.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pending: dict[str, list[pa.RecordBatch]] = {}
        size: dict[str, int] = {}
        seq: dict[str, int] = {}

        def flush(owner):
            tbl = pa.Table.from_batches(pending.pop(owner)).combine_chunks()
            size.pop(owner, None)
            for b in tbl.to_batches():
                s = seq.get(owner, 0)
                seq[owner] = s + 1
                yield pa.RecordBatch.from_pydict(
                    {OWNER: [owner], "block_id": [(part << 32) | s], "n_rows": [b.num_rows],
                     "stats": [None if lookup is None else block_stats(b, lookup)], "payload": [_ipc_bytes(b)]},
                    schema=pa.schema([(OWNER, pa.string()), ("block_id", pa.int64()), ("n_rows", pa.int32()),
                                      ("stats", pa.binary()), ("payload", pa.binary())]))

        for batch in batches:
            if batch.num_rows == 0:
                continue
            owners = batch.column(OWNER)
            if owners.null_count:
                raise ValueError(f"{owners.null_count} rows have no owner and cannot be sealed")
            data = batch.select(columns).rename_columns(names)
            distinct = pa.compute.unique(owners).to_pylist()
            for owner in distinct:
                piece = data.filter(pa.compute.equal(owners, owner)) if len(distinct) > 1 else data
                # slice so that no block grows far beyond the target size
                step = max(1, int(block_bytes * piece.num_rows / max(piece.nbytes, 1)))
                for start in range(0, piece.num_rows, step):
                    sl = piece.slice(start, step)
                    pending.setdefault(owner, []).append(sl)
                    size[owner] = size.get(owner, 0) + sl.nbytes
                    if size[owner] >= block_bytes:
                        yield from flush(owner)
        for owner in list(pending):
            yield from flush(owner)

    return pack


def _unpacker(schema_json: str, columns: list[str] | None, with_position: bool, with_owner: bool):
    """mapInArrow function: decrypted blocks -> typed rows (optionally with position and owner)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(OWNER).to_pylist()
            payloads = batch.column("payload").to_pylist()
            ids = batch.column("block_id").to_pylist()
            counts = batch.column("n_rows").to_pylist()
            offs = batch.column("_offset").to_pylist() if with_position else None
            for i, payload in enumerate(payloads):
                with pa.ipc.open_stream(payload) as r:
                    tbl = r.read_all()
                if tbl.num_rows != counts[i]:
                    raise TamperError(f"block {ids[i]} holds {tbl.num_rows} rows, sealed as {counts[i]}")
                if columns is not None:
                    tbl = tbl.select(columns)
                if with_position:
                    n = tbl.num_rows
                    tbl = tbl.append_column("_pos", pa.array(range(offs[i] + 1, offs[i] + 1 + n), pa.int64()))
                if with_owner:
                    tbl = tbl.append_column(OWNER, pa.array([owners[i]] * tbl.num_rows, pa.string()))
                for b in tbl.to_batches():
                    yield b

    return unpack


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{path}/data")


# ---------------------------------------------------------------- writing

def write_sealed(df: DataFrame, ring: Keyring, path: str, *, owner: str | None = None,
                 owner_col: str | None = None, recipients: list[str] | None = None,
                 padding_col: str | None = None, block_bytes: int = BLOCK_BYTES,
                 mode: str = "overwrite", batch: str | None = None, lookup: tuple[str, ...] = ()) -> dict:
    """Seal ``df`` at ``path``.

    Keys: the one of ``owner``; or each row's ``owner_col`` (one sub-table per
    owner); or, with ``recipients``, one full copy per recipient, packed once and
    encrypted under every recipient's key.  Owners without a usable key are
    refused.  An empty input still gives a valid table for a named ``owner`` or ``recipients``.

    ``mode`` is ``overwrite`` or ``append``.  Appended rows count all at once or,
    if the write breaks off, not at all; several writers may append at the same
    time.  An append named by ``batch`` counts once, however often it is sent.
    ``lookup`` names columns that readers search for single values.

    Returns the write's id and rows sealed per owner, and whether the batch was ``repeated``.
    """
    if sum(x is not None for x in (owner, owner_col, recipients)) != 1:
        raise ValueError("give exactly one of owner, owner_col or recipients")
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode}")
    columns = df.columns
    safe = [f"c{i}" for i in range(len(columns))]
    if owner_col is not None:
        owner_expr = F.col(f"`{owner_col}`").cast("string")
    else:
        owner_expr = F.lit(owner if owner is not None else "")
    named = [owner] if owner is not None else (list(recipients) if recipients is not None else None)
    if named is not None:
        ring.require(named)
    spark = df.sparkSession
    earlier = earlier_writes(spark, ring, path, df.schema) if mode == "append" else {}
    sent = {h["owner"]: h["rows"] for h in earlier.values() if batch is not None and h["batch"] == batch}
    if sent:
        return {"table_id": next(w for (w, _), h in earlier.items() if h["batch"] == batch), "rows": sent, "repeated": True}
    # positional names keep names such as ``MCP.1`` away from name resolution
    tagged = df.select(*[F.col(f"`{c}`").alias(s) for c, s in zip(columns, safe)], owner_expr.alias(OWNER))
    blocks = tagged.mapInArrow(_packer(safe, columns, block_bytes, lookup), BLOCK_SCHEMA)
    if recipients is not None:
        blocks = blocks.withColumn(OWNER, F.explode(F.array(*[F.lit(r) for r in recipients])))
    return seal_blocks(blocks, ring, path, df.schema, padding_col, named, mode, batch, earlier)


def earlier_writes(spark: SparkSession, ring: Keyring, path: str, schema: T.StructType) -> Headers:
    """Headers of the table at ``path`` that the keyring opens, if there is one; rows of ``schema`` must fit it."""
    if not exists(spark, f"{path}/_manifest"):
        return {}
    headers = read_manifest(spark, ring, path, known_only=True)
    for h in headers.values():
        kept = [(f.name, f.dataType) for f in T.StructType.fromJson(json.loads(h["schema"]))]
        if kept != [(f.name, f.dataType) for f in schema]:
            raise ValueError(f"rows of {schema.simpleString()} do not fit the sealed table {path}")
    return headers


def block_aad(*more: str) -> Column:
    """What binds a stored block, or with ``more`` something that belongs to it, to its place."""
    return F.concat_ws(":", WRITE, OWNER, "block_id", "n_rows", *map(F.lit, more))


def seal_blocks(blocks: DataFrame, ring: Keyring, path: str, schema: T.StructType, padding_col: str | None,
                named: list[str] | None, mode: str = "overwrite", batch: str | None = None,
                earlier: Headers | None = None) -> dict:
    """Encrypt packed blocks (``_owner, block_id, n_rows, stats, payload``) and write data, then manifest."""
    spark = blocks.sparkSession
    write = new_write()
    keyed = ring.attach(blocks, OWNER, how="left").withColumn(WRITE, F.lit(write))
    # a keyless owner's block meets raise_error instead of being written in clear
    ct = F.when(F.col("_key").isNull(),
                F.raise_error(F.concat(F.lit("no usable key for owner "), F.col(OWNER)))
                ).otherwise(seal(F.col("payload"), F.col("_key"), block_aad()))
    (keyed.select(WRITE, OWNER, "block_id", "n_rows", seal(F.col("stats"), F.col("_key"), block_aad("stats")).alias("stats"),
                  ct.alias("ct")).write.mode(mode).partitionBy(WRITE, OWNER).parquet(f"{path}/data"))
    return _write_manifest(spark, ring, path, write, schema, padding_col, named, mode, batch, earlier or {})


def rekey(spark: SparkSession, ring: Keyring, src: str, dst: str, recipients: list[str],
          owners: list[str] | None = None) -> dict:
    """Re-encrypt a sealed table for each recipient without unpacking its rows.

    The source is verified against its manifest and opened with its owner's key;
    every block is then sealed under each recipient's key in a new table.
    """
    headers = read_manifest(spark, ring, src, owners)
    verify_blocks(spark, ring, src, headers)
    schema = T.StructType.fromJson(json.loads(next(iter(headers.values()))["schema"]))
    padding = next(iter(headers.values())).get("padding")
    ring.require(recipients)
    blocks = open_blocks(spark, ring, src, headers, with_stats=True)
    if len({w for w, _ in headers}) > 1:
        # blocks of several writes join one: their partitions are numbered anew, in order of the writes
        parts = _manifest_parts(spark, ring, src, headers).select(WRITE, OWNER, "part", (
            F.row_number().over(Window.partitionBy(OWNER).orderBy("number", WRITE, "part")) - 1).cast("bigint").alias("_new"))
        blocks = (blocks.withColumn("part", F.shiftright("block_id", 32).cast("int")).join(parts, [WRITE, OWNER, "part"])
                  .withColumn("block_id", F.shiftleft("_new", 32) + F.col("block_id").bitwiseAND(F.lit(0xFFFFFFFF))))
    blocks = blocks.drop(WRITE, "part", "_new").withColumn(OWNER, F.explode(F.array(*[F.lit(r) for r in recipients])))
    return seal_blocks(blocks, ring, dst, schema, padding, list(recipients))


def manifest_aad() -> Column:
    return F.concat_ws(":", F.lit("manifest"), WRITE, OWNER, "kind", F.coalesce(F.col("part").cast("string"), F.lit("")))


def header_text(owner: str, rows: int, schema: T.StructType, padding_col: str | None, batch: str | None, earlier: Headers) -> str:
    """The manifest header of a write of ``owner`` that comes after ``earlier`` ones."""
    mine = {w: h for (w, o), h in earlier.items() if o == owner}
    return json.dumps({"version": FORMAT_VERSION, "owner": owner, "schema": schema.json(), "rows": rows,
                       "padding": padding_col, "batch": batch,
                       "number": 1 + max((h["number"] for h in earlier.values()), default=0),
                       "after": sorted(set(mine) - {w for h in mine.values() for w in h["after"]})}, sort_keys=True)


def new_write() -> str:
    return "w" + uuid.uuid4().hex[:31]


def _write_manifest(spark: SparkSession, ring: Keyring, path: str, write: str, schema: T.StructType,
                    padding_col: str | None, named: list[str] | None, mode: str, batch: str | None,
                    earlier: Headers) -> dict:
    stored = _stored(spark, path).where(F.col(WRITE) == write).select(OWNER, "block_id", "n_rows")
    parts = (stored.groupBy(OWNER, F.shiftright(F.col("block_id"), 32).cast("int").alias("part"))
             .agg(F.count(F.lit(1)).alias("blocks"), F.sum("n_rows").alias("rows")))
    totals = {r[OWNER]: int(r["rows"]) for r in parts.groupBy(OWNER).agg(F.sum("rows").alias("rows")).collect()}
    for o in named or []:
        totals.setdefault(o, 0)
    headers = [(o, header_text(o, n, schema, padding_col, batch, earlier)) for o, n in sorted(totals.items())]
    head_df = spark.createDataFrame(headers, f"{OWNER} string, body string").select(
        OWNER, F.lit("header").alias("kind"), F.lit(None).cast("int").alias("part"), "body")
    part_df = parts.select(OWNER, F.lit("part").alias("kind"), "part",
                           F.to_json(F.struct("blocks", "rows")).alias("body"))
    rows = head_df.unionByName(part_df).withColumn(WRITE, F.lit(write))
    # a single file, so that it is there whole or not at all
    (ring.attach(rows, OWNER).select(WRITE, OWNER, "kind", "part", seal(F.col("body"), F.col("_key"), manifest_aad()).alias("ct"))
     .coalesce(1).write.mode(mode).parquet(f"{path}/_manifest"))
    return {"table_id": write, "rows": totals, "repeated": False}


# ---------------------------------------------------------------- reading

def read_manifest(spark: SparkSession, ring: Keyring, path: str, owners: list[str] | None = None,
                  known_only: bool = False) -> Headers:
    """Open the manifest's headers; a wrong key fails, and so does a write that others name but is gone.

    Without ``owners`` the keyring must have every owner's key, unless ``known_only``.
    """
    man = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_manifest").where(F.col("kind") == "header")
    if owners is not None:
        ring.require(owners)
        man = man.where(F.col(OWNER).isin(owners))
    opened = ring.attach(man, OWNER, how="left")
    missing = [] if known_only else [r[0] for r in opened.where(F.col("_key").isNull()).select(OWNER).distinct().collect()]
    if missing:
        raise PermissionError(f"no usable key for owner(s): {', '.join(sorted(missing))}")
    rows = opened.where(F.col("_key").isNotNull()).select(
        WRITE, OWNER, open_sealed(F.col("ct"), F.col("_key"), manifest_aad()).cast("string").alias("body")).collect()
    return counted_headers({(r[WRITE], r[OWNER]): json.loads(r["body"]) for r in rows}, path)


def counted_headers(headers: Headers, path: str) -> Headers:
    """The headers of writes that count, after checking that none is gone."""
    gone = {w for (_, o), h in headers.items() for w in h["after"] if (w, o) not in headers}
    if gone:
        raise TamperError(f"sealed table {path} lacks the write(s) {', '.join(sorted(gone))}")
    # two writers may have sent the same batch at once: the first by number and id counts
    first: dict[str, tuple[int, str]] = {}
    for (write, _), h in headers.items():
        if h["batch"] is not None:
            first[h["batch"]] = min(first.get(h["batch"], (h["number"], write)), (h["number"], write))
    return {(w, o): h for (w, o), h in headers.items() if h["batch"] is None or first[h["batch"]][1] == w}


def _written(df: DataFrame, headers: Headers) -> DataFrame:
    """Rows of ``df`` that belong to the headers' writes and owners; both are folders, so others are not read."""
    return df.where(F.col(WRITE).isin(sorted({w for w, _ in headers})) & F.col(OWNER).isin(sorted({o for _, o in headers})))


def _manifest_parts(spark: SparkSession, ring: Keyring, path: str, headers: Headers) -> DataFrame:
    """Blocks and rows of every written partition, with the number of its write."""
    ids = spark.createDataFrame([(w, o, h["number"]) for (w, o), h in headers.items()], f"{WRITE} string, {OWNER} string, number int")
    man = (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_manifest").where(F.col("kind") == "part")
           .join(F.broadcast(ids), [WRITE, OWNER]))
    body = open_sealed(F.col("ct"), F.col("_key"), manifest_aad()).cast("string")
    return (ring.attach(man, OWNER)
            .select(WRITE, OWNER, "part", "number", F.from_json(body, "blocks bigint, rows bigint").alias("m"))
            .select(WRITE, OWNER, "part", "number", "m.blocks", "m.rows"))


def block_findings(spark: SparkSession, ring: Keyring, path: str, headers: Headers) -> DataFrame:
    """Blocks that disagree with the manifest: (write, owner, part, seq, kind).

    Reads only block ids and row counts (column pruning skips the ciphertext).
    Kinds: missing, repeated, out_of_order, unexpected, count.
    """
    stored = (_written(_stored(spark, path), headers)
              .select(WRITE, OWNER, "block_id", "n_rows",
                      F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.row_index").alias("row_index"))
              .withColumn("part", F.shiftright(F.col("block_id"), 32).cast("int"))
              .withColumn("seq", F.col("block_id").bitwiseAND(F.lit(0xFFFFFFFF)).cast("bigint")))
    parts, keys = _manifest_parts(spark, ring, path, headers), [WRITE, OWNER, "part"]
    # every stored block must fall inside its part's sealed count, once
    per_block = stored.groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias("copies"))
    checked = per_block.join(parts.select(*keys, "blocks"), keys, "left")
    unexpected = checked.where(F.col("blocks").isNull() | (F.col("seq") >= F.col("blocks"))).select(
        *keys, "seq", F.lit("unexpected").alias("kind"))
    repeated = checked.where(F.col("copies") > 1).select(*keys, "seq", F.lit("repeated").alias("kind"))
    # a part whose present block count falls short has missing blocks
    have = per_block.groupBy(*keys).agg(F.count(F.lit(1)).alias("present"))
    short = (parts.join(have, keys, "left")
             .where(F.coalesce(F.col("present"), F.lit(0)) < F.col("blocks"))
             .select(*keys, F.lit(None).cast("bigint").alias("seq"), F.lit("missing").alias("kind")))
    # within a stored file the sequence must rise with the physical position
    w = Window.partitionBy("file").orderBy("row_index")
    order = (stored.withColumn("prev", F.lag("block_id").over(w))
             .where(F.col("prev") >= F.col("block_id"))
             .where(F.col("prev") != F.col("block_id"))
             .select(*keys, "seq", F.lit("out_of_order").alias("kind")))
    return unexpected.unionByName(repeated).unionByName(short).unionByName(order)


def verify_blocks(spark: SparkSession, ring: Keyring, path: str, headers: Headers) -> None:
    bad = block_findings(spark, ring, path, headers).limit(20).collect()
    if bad:
        desc = ", ".join(f"{r[OWNER]}/{r['part']}/{r['seq']}:{r['kind']}" for r in bad)
        raise TamperError(f"sealed table {path} does not match its manifest: {desc}")


def matching_blocks(spark: SparkSession, ring: Keyring, path: str, headers: Headers, filters: list[Filter]) -> DataFrame:
    """Every block with ``held``: whether its statistics allow a row that passes all ``filters``.

    Reads and opens statistics only.
    """
    kept = _written(_stored(spark, path), headers).select(WRITE, OWNER, "block_id", "n_rows", "stats")
    stats = open_sealed(F.col("stats"), F.col("_key"), block_aad("stats"))
    return ring.attach(kept, OWNER).select(WRITE, OWNER, "block_id", "n_rows", may_hold(filters)(stats).alias("held"))


def open_blocks(spark: SparkSession, ring: Keyring, path: str, headers: Headers, strict: bool = True,
                with_stats: bool = False, filters: list[Filter] | None = None) -> DataFrame:
    """Stored blocks with their decrypted ``payload`` (NULL where not ``strict`` and altered).

    With ``filters``, blocks that cannot hold a matching row stay sealed and are left out.
    """
    data = _written(_stored(spark, path), headers)
    if filters:
        held = matching_blocks(spark, ring, path, headers, filters).where("held").select(WRITE, OWNER, "block_id")
        few = [r[0] for r in held.select("block_id").distinct().limit(PUSHED_BLOCKS + 1).collect()]
        if len(few) <= PUSHED_BLOCKS:  # the ids reach the Parquet reader, which then skips the other blocks' pages
            data, held = data.where(F.col("block_id").isin(few)), F.broadcast(held)
        data = data.join(held, [WRITE, OWNER, "block_id"], "left_semi")
    opener = open_sealed if strict else try_open
    keyed = ring.attach(data, OWNER)
    more = [open_sealed(F.col("stats"), F.col("_key"), block_aad("stats")).alias("stats")] if with_stats else []
    return keyed.select(WRITE, OWNER, "block_id", "n_rows", *more, opener(F.col("ct"), F.col("_key"), block_aad()).alias("payload"))


def _block_offsets(spark: SparkSession, ring: Keyring, path: str, headers: Headers) -> DataFrame:
    """Row offset of every block in stored order (write, owner, block), from small columns only."""
    parts = _manifest_parts(spark, ring, path, headers)
    wp = Window.partitionBy(OWNER).orderBy("number", WRITE, "part").rowsBetween(Window.unboundedPreceding, -1)
    part_off = parts.select(WRITE, OWNER, "part", F.coalesce(F.sum("rows").over(wp), F.lit(0)).alias("part_off"))
    stored = (_written(_stored(spark, path), headers)
              .select(WRITE, OWNER, "block_id", "n_rows", F.shiftright(F.col("block_id"), 32).cast("int").alias("part")))
    wb = Window.partitionBy(WRITE, OWNER, "part").orderBy("block_id").rowsBetween(Window.unboundedPreceding, -1)
    return (stored.withColumn("blk_off", F.coalesce(F.sum("n_rows").over(wb), F.lit(0)))
            .join(part_off, [WRITE, OWNER, "part"])
            .select(WRITE, OWNER, "block_id", (F.col("part_off") + F.col("blk_off")).cast("bigint").alias("_offset")))


def open_sealed_table(spark: SparkSession, ring: Keyring, path: str, *, owners: list[str] | None = None,
                      columns: list[str] | None = None, with_owner: bool = False,
                      with_position: bool = False, drop_padding: bool = True, verify: bool = True,
                      filters: list[Filter] | None = None, writes: list[str] | None = None) -> DataFrame:
    """Open a sealed table, with all that was appended to it, as typed rows in the schema sealed with it.

    ``owners`` limits the owners' sub-tables read (partition pruning); each is
    opened with that owner's key.  ``columns`` prunes columns after decryption.
    ``with_position`` adds ``_pos``, the 1-based row position in stored order
    per owner.  Padding rows are withheld unless ``drop_padding`` is false.

    ``filters`` such as ``("age", "<", 30)`` or ``("id", "in", [7, 9])`` keep the rows
    that pass them all; blocks that can hold none stay sealed.  ``writes`` names writes
    (by the id that ``write_sealed`` returned) that must be there: only so can a reader
    notice that the latest ones were taken away.
    """
    headers = read_manifest(spark, ring, path, owners)
    if not headers:
        raise TamperError(f"sealed table {path} has no readable manifest")
    lost = set(writes or []) - {w for w, _ in headers}
    if lost:
        raise TamperError(f"sealed table {path} lacks the write(s) {', '.join(sorted(lost))}")
    schemas = {h["schema"] for h in headers.values()}
    schema = T.StructType.fromJson(json.loads(next(iter(schemas))))
    if any([(f.name, f.dataType) for f in T.StructType.fromJson(json.loads(s))] != [(f.name, f.dataType) for f in schema]
           for s in schemas):
        raise TamperError("parts of one sealed table disagree on its schema")
    padding = next(iter(headers.values())).get("padding")
    if verify:
        verify_blocks(spark, ring, path, headers)
    blocks = open_blocks(spark, ring, path, headers, filters=filters)
    if with_position:
        offsets = _block_offsets(spark, ring, path, headers)
        blocks = blocks.join(offsets, [WRITE, OWNER, "block_id"])
    keep = columns if columns is not None else [f.name for f in schema.fields]
    padding = padding if drop_padding else None
    extra = [c for c in dict.fromkeys([*[c for c, _, _ in filters or []], *([padding] if padding else [])]) if c not in keep]
    out_fields = [schema[c] for c in keep + extra]
    out_schema = T.StructType(out_fields + ([T.StructField("_pos", T.LongType())] if with_position else [])
                              + ([T.StructField(OWNER, T.StringType())] if with_owner else []))
    rows = blocks.mapInArrow(_unpacker(schema.json(), keep + extra, with_position, with_owner), out_schema)
    if padding:
        rows = rows.where(~F.coalesce(F.col(f"`{padding}`"), F.lit(False)))
    for column, comparison, value in filters or []:
        rows = rows.where(compared(F.col(f"`{column}`"), comparison, value))
    return rows.drop(*extra)


class SessionTable:
    """Rows sealed within the session: encrypted blocks in executors' memory and a manifest on the driver, no files.

    Blocks that memory cannot hold go to Spark's own scratch space, encrypted as they are; those of a lost
    executor are made again from the input.
    """

    def __init__(self, df: DataFrame, ring: Keyring, owner: str, block_bytes: int = BLOCK_BYTES):
        ring.require([owner])
        self.ring, self.schema, safe = ring, df.schema, [f"c{i}" for i in range(len(df.columns))]
        tagged = df.select(*[F.col(f"`{c}`").alias(s) for c, s in zip(df.columns, safe)], F.lit(owner).alias(OWNER))
        packed = ring.attach(tagged.mapInArrow(_packer(safe, df.columns, block_bytes), BLOCK_SCHEMA), OWNER)
        packed = packed.withColumn(WRITE, F.lit(new_write()))
        self.blocks = packed.select(WRITE, OWNER, "block_id", "n_rows", seal(F.col("payload"), F.col("_key"), block_aad())
                                    .alias("ct")).persist(StorageLevel.MEMORY_AND_DISK)
        self.manifest = self._counts()

    def _counts(self) -> dict[int, tuple[int, int]]:
        parts = self.blocks.groupBy(F.shiftright("block_id", 32)).agg(F.count_distinct("block_id"), F.sum("n_rows")).collect()
        return {part: (blocks, rows) for part, blocks, rows in parts}

    def open(self) -> DataFrame:
        """The rows again, after comparing the blocks with the manifest."""
        if self._counts() != self.manifest:
            raise TamperError("sealed blocks of the session do not match their manifest")
        payload = open_sealed(F.col("ct"), F.col("_key"), block_aad()).alias("payload")
        return self.ring.attach(self.blocks, OWNER).select(OWNER, "block_id", "n_rows", payload).mapInArrow(
            _unpacker("", None, False, False), self.schema)

    def release(self) -> None:
        """Free the memory; opened rows that are still needed are then sealed anew from the input."""
        self.blocks.unpersist()


def sealed_step(df: DataFrame) -> DataFrame:
    """Continue from a sealed copy of ``df`` in the shared checkpoint folder.

    Like a reliable checkpoint it cuts the lineage and survives lost executors, but the copy is
    encrypted under a key that only this session knows.  Being private to the session it needs no
    manifest; its blocks are still authenticated.
    """
    spark, names = df.sparkSession, df.columns
    ring, path = Keyring.generated(spark, ["session"]), new_run_dir(spark, "steps")
    safe = [f"c{i}" for i in range(len(names))]
    tagged = df.select(*[F.col(f"`{c}`").alias(s) for c, s in zip(names, safe)], F.lit("session").alias(OWNER))
    place = F.concat_ws(":", "block_id", "n_rows")
    blocks = ring.attach(tagged.mapInArrow(_packer(safe, names, BLOCK_BYTES), BLOCK_SCHEMA), OWNER)
    (blocks.select(OWNER, "block_id", "n_rows", seal(F.col("payload"), F.col("_key"), place).alias("ct"))
     .write.parquet(path))
    stored = ring.attach(spark.read.schema(f"{OWNER} string, block_id bigint, n_rows int, ct binary").parquet(path), OWNER)
    payload = open_sealed(F.col("ct"), F.col("_key"), place).alias("payload")
    return stored.select(OWNER, "block_id", "n_rows", payload).mapInArrow(
        _unpacker("", None, False, False), df.schema)


def sealed_text_step(df: DataFrame, text_col: str) -> DataFrame:
    """Like ``sealed_step``, but only the text (or binary) column is encrypted, row by row in the JVM.

    Numbers and names stay readable, so a later step reads just the columns it needs.
    """
    spark = df.sparkSession
    ring, path = Keyring.generated(spark, ["session"]), new_run_dir(spark, "steps")
    text, columns = F.col(text_col), df.columns

    def with_text(rows: DataFrame, value) -> DataFrame:
        keyed = ring.attach(rows, F.lit("session"))
        return keyed.withColumn(text_col, value(text, F.col("_key"), F.lit("step"))).select(*columns)

    with_text(df, seal).write.parquet(path)
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == text_col else f for f in df.schema.fields])
    stored = spark.read.schema(schema).parquet(path)
    return with_text(stored, lambda *sealed: open_sealed(*sealed).cast(df.schema[text_col].dataType))
