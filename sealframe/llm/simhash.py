"""Near-duplicate groups of documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on a whole block when the 64 bits are cut
into more blocks than ``radius``.  Fingerprints are therefore dealt into shards by the bits of one or
more blocks, each shard grows a BK-tree, and a search follows only the edges within the radius.  Shards
return links that span their groups, never all pairs, and the links are merged across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.llm.common import doc_key, saved, signed
from sealframe.llm.components import components

SEED = 42
SHARD_ROWS = 64        # aimed-at fingerprints in a shard
TILE_ROWS = 20_000     # larger shards are searched in tiles of two parts


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    Words are runs without ASCII white space, lower-cased in A-Z only, and repeats count.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return signed(xxhash.xxh64_intdigest(joined, SEED))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return signed(sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist()))


def fingerprint_of(text_col: str, shingle: int) -> Column:
    """The signed 64-bit fingerprint of a text column."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t if isinstance(t, str) else None, shingle) for t in texts], dtype="int64")

    return simhash(F.col(text_col)).alias("fp")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every row."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), fingerprint_of(text_col, shingle))


class LinkingTree:
    """A BK-tree that joins every added fingerprint to all earlier ones within the radius.

    A node holds its fingerprint, its children by their distance to it, and one member of the group to
    which its whole subtree belongs (None once it spans several).  A search skips subtrees that are
    already in the searched fingerprint's own group, so large groups of copies stay cheap.
    """

    def __init__(self, radius: int):
        self.radius, self.root, self.parent = radius, None, {}

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(self, x: int) -> None:
        if x in self.parent:
            return
        self.parent[x] = x
        if self.root is None:
            self.root = [x, {}, x]
            return
        group, stack = x, [self.root]
        while stack:
            value, children, member = stack.pop()
            if member is not None and self.find(member) == group:
                continue
            gap = (value ^ x).bit_count()
            if gap <= self.radius:
                other = self.find(value)
                if other != group:
                    self.parent[max(group, other)] = group = min(group, other)
            for edge, child in children.items():
                if abs(edge - gap) <= self.radius:
                    stack.append(child)
        node = self.root
        while True:
            if node[2] is not None and self.find(node[2]) != group:
                node[2] = None
            gap = (node[0] ^ x).bit_count()
            if gap not in node[1]:
                node[1][gap] = [x, {}, x]
                return
            node = node[1][gap]

    def links(self) -> Iterator[tuple[int, int]]:
        """Each member of a group with the group's smallest member."""
        return ((x, root) for x in self.parent if (root := self.find(x)) != x)


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    With ``radius + e`` blocks, ``e`` of them are always equal; ``e`` grows with the number of
    fingerprints so that shards stay small.
    """
    for equal in range(1, 4):
        cuts = np.linspace(0, 64, radius + equal + 1).round().astype(int)
        blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
        if count <= SHARD_ROWS << (64 * equal // (radius + equal)):
            break
    return [sum(c) for c in combinations(blocks, equal)]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``radius`` bits of each other."""
    masks = shard_masks(distinct.count(), radius)
    shards = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(signed(m))) for m in masks]))
                             .alias("mask", "bits"))
    large = shards.groupBy("mask", "bits").count().where(F.col("count") > TILE_ROWS).select(
        "mask", "bits", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda x: F.least(x, part) * F.col("parts") + F.greatest(x, part))
    tiles = shards.join(large, ["mask", "bits"], "left").select(
        "fp", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)).alias("tile"), "mask", "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree, found = None, None, []
        for batch in batches:
            for fp, *shard in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != last:
                    found += tree.links() if tree else []
                    last, tree = shard, LinkingTree(radius)
                tree.add(fp & 0xFFFFFFFFFFFFFFFF)
            if found:
                yield _links(found)
                found = []
        found += tree.links() if tree else []
        if found:
            yield _links(found)

    by = ["mask", "bits", "tile"]
    return tiles.repartition(*by).sortWithinPartitions(*by, "fp").select("fp", *by).mapInArrow(search, "a bigint, b bigint")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.uint64).view(np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _members(rows: DataFrame, key: Column, radius: int) -> DataFrame:
    """Each fingerprint ``fp`` of ``rows`` with the smallest ``key`` of its rows, ``first``, and its ``component``."""
    distinct = saved(rows.groupBy("fp").agg(F.min(key).alias("first")), "distinct")
    groups = components(near_links(distinct.select("fp"), radius))
    return distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over near fingerprints.

    Null and wordless texts have fingerprint 0 and are linked like any other.  Repeated rows come back
    as often as they occur, null ids stay null and never name a group that has another id; further
    columns are ignored.  An empty table gives an empty table.
    """
    rows = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    member = _members(rows, F.col("doc_id"), radius)
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, columns as they are.

    The row of smallest ``doc_id`` stays, one without an id only if the whole group has none.  Among
    different texts under that id, a hash of the text decides; of rows equal in id and text, one stays.
    """
    key = doc_key("doc_id", "text")
    rows = docs.select(F.col("doc_id").isNull().alias("_no_id"), *key, fingerprint_of("text", shingle))
    members = _members(rows, F.struct("_no_id", "_id", "_hash"), radius)
    kept = members.groupBy("component").agg(F.min("first").alias("at")).select("at._id", "at._hash")
    named = docs.select(F.struct("*").alias("_row"), *key).join(kept, ["_id", "_hash"], "left_semi")
    return named.dropDuplicates(["_id", "_hash"]).select("_row.*")
