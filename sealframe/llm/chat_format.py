"""Turning chat records of different layouts into one marked-up text per conversation.

Native DataFrame operations only.  The nested field paths that a record fills in are hashed, and the
hash selects the declared mapping from its layout to turns.  Turns are written between control strings;
texts that contain such strings get a backslash inside them, which reading removes again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = "struct<turn:bigint,role:string,text:string>"
OPEN, CLOSE = "<turn:", "</turn>\n"
CONTROL, ESCAPED = r"<(\\*)(/?turn)", r"<\\(\\*)(/?turn)"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def turn(number: int | Column, role: str | Column, text: Column) -> Column:
    """One canonical turn."""
    value = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.struct(value(number).cast("bigint").alias("turn"), value(role).cast("string").alias("role"),
                    text.cast("string").alias("text"))


def _listed(field: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(field, lambda m, n: turn(n, m[role], m[text]))


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths it always has, those it may have, and its turns."""
    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = [
    Layout("turn rows", (), ("turn", "role", "text"), lambda: F.array(turn(F.col("turn"), F.col("role"), F.col("text")))),
    Layout("messages", ("messages[].content", "messages[].role"), (), _listed("messages", "role", "content")),
    Layout("conversations", ("conversations[].from", "conversations[].value"), (), _listed("conversations", "from", "value")),
    Layout("prompt", ("completion", "prompt"), (), lambda: F.array(
        turn(0, "user", F.col("prompt")), turn(1, "assistant", F.col("completion")))),
    Layout("instruction", ("instruction", "output"), (), lambda: F.array(
        turn(0, "user", F.col("instruction")), turn(1, "assistant", F.col("output")))),
    Layout("instruction with input", ("input", "instruction", "output"), (), lambda: F.array(
        turn(0, "user", F.concat_ws("\n\n", "instruction", "input")), turn(1, "assistant", F.col("output")))),
]


def paths(field: str, kind: T.DataType) -> list[str]:
    """The paths of all leaves under a field; ``[]`` marks a list."""
    if isinstance(kind, T.ArrayType):
        return paths(f"{field}[]", kind.elementType)
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in paths(f"{field}.{f.name}", f.dataType)]
    return [field]


def canonical_turns(records: DataFrame, id_col: str = "conv_id", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn, whatever the layout of its record.

    A record has the fields that are not null in its row; only fields that some layout names count, so
    further columns do no harm.  A record whose fields match no layout becomes one turn of the role
    ``unknown`` that holds it as JSON: nothing is dropped.  Common other names of roles are translated.
    """
    named = {p.split("[")[0].split(".")[0] for lay in layouts for p in lay.required + lay.optional}
    fields = sorted((f for f in records.schema.fields if f.name in named and f.name != id_col), key=lambda f: f.name)
    filled = F.xxhash64(F.concat_ws(",", *[
        F.when(F.col(f.name).isNotNull(), F.lit(",".join(sorted(paths(f.name, f.dataType))))) for f in fields]))
    found = {p for f in fields for p in paths(f.name, f.dataType)}
    turns = F.array(turn(0, "unknown", F.to_json(F.struct(*[f.name for f in fields]))))
    for lay in layouts:
        if set(lay.required) <= found and found & {*lay.required, *lay.optional}:
            optional = [p for p in lay.optional if p in found]
            known = [F.xxhash64(F.lit(",".join(sorted(lay.required + extra))))
                     for n in range(len(optional) + 1) for extra in combinations(optional, n)]
            turns = F.when(filled.isin(known), lay.turns().cast(f"array<{TURN}>")).otherwise(turns)
    rows = records.select(F.col(id_col).alias("conv_id"), F.explode(turns).alias("t")).select("conv_id", "t.*")
    role = F.col("role")
    for other, standard in ROLES.items():
        role = F.when(F.col("role") == other, standard).otherwise(role)
    return rows.withColumn("role", role)


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one backslash after its ``<``."""
    return F.regexp_replace(text, CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "<$1$2")


def format_chats(records: DataFrame, id_col: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists where in ``formatted``, in characters from 0, the texts of the role ``learned``
    lie.  Turns are ordered by number, then role and text; repeated rows all stay.  Null texts and roles
    are empty.  Rows without an id form one conversation.  An empty table gives an empty table.
    """
    turns = canonical_turns(records, id_col).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit(">"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    marked = turns.withColumn("head", head).withColumn(
        "start", F.coalesce(F.sum(F.length("head") + F.length("text") + len(CLOSE)).over(before), F.lit(0)))
    ordered = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "head", "text", "role"))).alias("t"))
    return ordered.select(
        "conv_id", F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["role"] == learned), lambda x: F.struct(
            (x["start"] + F.length(x["head"])).alias("start"), F.length(x["text"]).cast("bigint").alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: F.length(p) > 0)
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
        unescape(F.regexp_replace(p, "^[^>]*>", "")).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order and unescaped, with nothing between them."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives, as counts and digests per conversation."""
    read = format_chats(records).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
