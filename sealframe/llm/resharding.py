"""Changing the sizes of dataset shards while moving as few bytes as possible.

Every old shard is cut into blocks by a hash of its rows.  A minimum-cost flow from old shard sizes to
new capacities says how many bytes go where, whole blocks realise it, and only moved blocks are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealframe.llm.common import free_prefix
from sealframe.workspace import new_run_dir

BLOCKS = 32_768  # over all old shards together; their statistics and places are small tables


def cheapest_flow(sizes: list[int], capacities: list[int], cost=lambda old, new: int(old != new)) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard at the least total cost.

    Augments along cheapest paths of the residual graph.  ``capacities`` must hold all ``sizes``.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold the old ones")
    flow = {(i, j): 0 for i in range(len(sizes)) for j in range(len(capacities))}
    left, room = list(sizes), list(capacities)
    while any(left):
        reach: dict[tuple[str, int], tuple[int, tuple | None]] = {("old", i): (0, None) for i, s in enumerate(left) if s}
        changed = True
        while changed:  # Bellman-Ford, because sending flow back has a negative cost
            changed = False
            for (i, j), sent in flow.items():
                steps = [(("old", i), ("new", j), cost(i, j))]
                if sent:
                    steps.append((("new", j), ("old", i), -cost(i, j)))
                for a, b, price in steps:
                    if a in reach and (b not in reach or reach[a][0] + price < reach[b][0]):
                        reach[b], changed = (reach[a][0] + price, a), True
        end = min((n for n in reach if n[0] == "new" and room[n[1]]), key=lambda n: reach[n][0])
        path = [end]
        while reach[path[-1]][1]:
            path.append(reach[path[-1]][1])
        path.reverse()
        hops = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in hops if a[0] == "new")])
        for a, b in hops:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return flow


def place_blocks(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """New shard and first slot of each block (old shard, block, rows, bytes), shards filled to equal bytes.

    Blocks follow the flow largest first, each to the shard that still expects most from its old shard.
    """
    old = sorted({b[0] for b in blocks} | set(range(shards)))
    sizes = [sum(b[3] for b in blocks if b[0] == o) for o in old]
    total = sum(sizes)
    due = cheapest_flow(sizes, [(total * (s + 1)) // shards - total * s // shards for s in range(shards)],
                        lambda i, s: int(old[i] != s))
    placed, slots = [], [0] * shards
    for shard, block, rows, size in sorted(blocks, key=lambda b: (-b[3], b[0], b[1])):
        i = old.index(shard)
        target = max(range(shards), key=lambda s: (due[i, s], s == shard))
        due[i, target] -= size
        placed.append((shard, block, target, slots[target]))
        slots[target] += rows
    return placed


def reshard(docs: DataFrame, old_shard: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
            columns: list[Column | str] | None = None, path: str | None = None) -> DataFrame:
    """``columns`` of every row (by default all), with its ``size``, new ``shard`` and ``slot`` there.

    ``old_shard`` is an integer column.  Shards 0 to ``shards`` - 1 get nearly equal bytes, a row counting
    the UTF-8 bytes of its text and one more, and slots count from 0 without gaps.  Rows that change shard
    are written under ``path`` (by default a new folder beside the checkpoints), in one folder per new
    shard, and are read back from there; all other rows stay in the files where they are.  Null texts have
    size 1, rows without an old shard count as shard 0, and repeated rows each get a slot.  Columns named
    like the added ones are replaced.  An empty table gives an empty table.
    """
    p = free_prefix(docs)
    keep = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    old = F.coalesce(F.col(old_shard).cast("int"), F.lit(0))
    count = max(1, docs.select(old.alias("o")).distinct().count())
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(max(1, BLOCKS // count))).cast("int")
    sized = docs.select(*keep, (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
                        old.alias(f"{p}old"), block.alias(f"{p}block"))
    stats = sized.groupBy(f"{p}old", f"{p}block").agg(F.count("*"), F.sum("size")).collect()
    places = docs.sparkSession.createDataFrame(place_blocks([tuple(r) for r in stats], shards),
                                               f"{p}old int, {p}block int, shard int, {p}first bigint")
    placed = sized.join(F.broadcast(places), [f"{p}old", f"{p}block"])  # at most BLOCKS rows
    path = path or new_run_dir(docs.sparkSession, "shards")
    moved = placed.where(f"{p}old <> shard")
    moved.withColumn(f"{p}to", F.col("shard")).hint("rebalance", F.col(f"{p}to")).write.partitionBy(f"{p}to").parquet(path)
    rewritten = docs.sparkSession.read.schema(moved.schema).parquet(path).select(*placed.columns)
    rows = placed.where(f"{p}old = shard").unionByName(rewritten)
    # counted within blocks, so that no task sorts a whole shard
    within = Window.partitionBy(f"{p}old", f"{p}block").orderBy(f"{p}order")
    return (rows.select(*(keep if columns is None else columns), "size", "shard", f"{p}old", f"{p}block", f"{p}first",
                        F.col(id_col).alias(f"{p}order"))
            .withColumn("slot", F.col(f"{p}first") + F.row_number().over(within) - 1)
            .drop(f"{p}old", f"{p}block", f"{p}first", f"{p}order"))
