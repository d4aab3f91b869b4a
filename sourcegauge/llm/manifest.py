"""Merkle manifests of tables: one root hash for all rows, and a proof for each.

The rows of a group (a document's source, say) are sorted by id and hashed. Every
``FANOUT`` neighbours are hashed into one node, and so on until one is left, the
group's root. The roots of all groups, in order, give the table's root the same way.
Who knows the root can check a row with its proof alone, the hashes of its neighbours
on the way up.

A row's place in its group, written in digits of base ``FANOUT``, tells the nodes above
it. So a block of rows is rolled up by grouping its digits away one after another,
each node keeping its children inside. Blocks are bounded; their top nodes are the
rows of the next stage, until one is left. On the way back each block learns the path
from its top to the root, and unfolds to one row per child.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.session import materialise

ship_by_value(__name__)

FANOUT = 3
BLOCK_LEVELS = 6  # of nodes above the rows of a block
PATH = "array<struct<left:string,right:string>>"


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of one row: each value as its length in UTF-8 bytes, a colon and itself; ``-`` for null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree, id, hash`` and more) with ``rank``: the place in its tree by id, from 0.

    Sorted in ranges, so a tree with most of the rows spreads over many tasks; each
    counts its own rows, and one number per task tells how many of its first tree came before.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.repartitionByRange(parts, "tree", "id", "hash").sortWithinPartitions("tree", "id", "hash")
    schema = ordered.selectExpr("*", "0 as part", "0L as row", "0L as place", "true as opens").schema
    at = nodes.columns.index("tree")

    def run(batches):
        part, row, place, tree, opens = TaskContext.get().partitionId(), 0, 0, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column(at))
            ends, trees = runs.run_ends.to_numpy(), runs.values.to_pylist()
            starts = np.append(0, ends[:-1])
            if row and trees[0] != tree:
                place, opens = 0, False
            places = np.arange(batch.num_rows) - np.repeat(starts, ends - starts)
            places[: ends[0]] += place
            first = np.zeros(batch.num_rows, bool)
            first[: ends[0]] = opens
            rows = row + np.arange(batch.num_rows)
            row, place, tree, opens = row + batch.num_rows, int(places[-1]) + 1, trees[-1], opens and len(trees) == 1
            added = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(rows), pa.array(places), pa.array(first)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    stored = materialise(ordered.mapInArrow(run, schema), "numbered-nodes")
    ends = F.max(F.struct("row", "tree", "place", "opens")).alias("last"), F.min(F.struct("row", "tree")).alias("first")
    before, tree, size = [0] * parts, None, 0
    for part, last, first in stored.groupBy("part").agg(*ends).orderBy("part").collect():
        before[part] = size if first["tree"] == tree else 0
        tree, size = last["tree"], last["place"] + 1 + (before[part] if last["opens"] else 0)
    earlier = F.when(F.col("opens"), F.get(F.lit(before).cast("array<bigint>"), F.col("part"))).otherwise(F.lit(0))
    return stored.withColumn("rank", F.col("place") + earlier).drop("part", "row", "place", "opens")


def rolled_up(nodes: DataFrame) -> DataFrame:
    """``tree, block, node``: the top node of each block of ``nodes`` (``tree, rank, hash, item``).

    A node is a struct of its hash and its children, each with its digit. The first node
    of a tree that is alone on its level is its root and goes up as it is.
    """
    digits = [f"digit{i}" for i in range(BLOCK_LEVELS)]
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = nodes.select(
        "tree",
        F.expr(f"rank div {FANOUT**BLOCK_LEVELS}").alias("block"),
        *(F.expr(f"cast(rank div {FANOUT**i} % {FANOUT} as int)").alias(digit) for i, digit in enumerate(digits)),
        F.struct("hash", "item").alias("node"),
    ).repartition(parts, "tree", "block")
    for i, digit in enumerate(digits):
        above = ["block", *digits[i + 1 :]]
        children = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        rows = rows.groupBy("tree", *above).agg(children.alias("children"))
        joined = F.sha2(F.array_join(F.col("children.node.hash"), ""), 256)
        alone = (F.size("children") == 1) & (F.greatest(*above, F.lit(0)) == 0)
        hashed = F.when(alone, F.col("children")[0]["node"]["hash"]).otherwise(joined)
        rows = rows.select("tree", *above, F.struct(hashed.alias("hash"), "children").alias("node"))
    return rows


def unfolded(node: Column, level: int = BLOCK_LEVELS) -> Column:
    """The rows below ``node``: structs of their item, hash and path up to the node."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), F.array().cast(PATH).alias("path")))
    children = node["children"]
    hashes = lambda chosen: F.array_join(F.transform(chosen, lambda c: c["node"]["hash"]), "")

    def below(child):
        left = hashes(F.filter(children, lambda c: c["digit"] < child["digit"]))
        right = hashes(F.filter(children, lambda c: c["digit"] > child["digit"]))
        # A root that went up as it was has no step.
        step = F.when(node["hash"] == child["node"]["hash"], F.array().cast(PATH)).otherwise(
            F.array(F.struct(left.alias("left"), right.alias("right")))
        )
        return F.transform(
            unfolded(child["node"], level - 1),
            lambda r: F.struct(r["item"].alias("item"), r["hash"].alias("hash"), F.concat(r["path"], step).alias("path")),
        )

    return F.flatten(F.transform(children, below))


def children_of(blocks: DataFrame, tops: DataFrame | None) -> DataFrame:
    """``item, hash, path, subroot`` of the rows in ``blocks``, whose top nodes have the paths in ``tops``."""
    if tops is None:
        known = blocks.select("node", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    else:
        nothing = F.lit(None).cast(blocks.schema["node"].dataType).alias("node")
        own = blocks.select("tree", "block", "node", F.lit(None).cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
        tops = tops.select("item.tree", "item.block", nothing, "path", "subroot")
        first = [F.first(c, ignorenulls=True).alias(c) for c in ("node", "path", "subroot")]
        known = own.unionByName(tops).groupBy("tree", "block").agg(*first)
    rows = known.select(F.explode(unfolded(F.col("node"))).alias("row"), F.col("path").alias("onward"), "subroot")
    return rows.select("row.item", "row.hash", F.concat("row.path", "onward").alias("path"), "subroot")


def prove(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", carry: tuple[str, ...] = ()) -> DataFrame:
    """``<id_col>, leaf, subroot, root, path`` for every row of ``docs``, and its columns named in ``carry``.

    ``leaf`` is the hash of the row's ``columns``, ``subroot`` that of its group and ``root``
    that of all. ``path`` has the hashes left and right of it on each level, the lowest
    first. Groups are sorted as text and rows by id, nulls first; rows of equal id by their
    hash. An empty table has no rows and no root.
    """
    item = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"carry{i}") for i, c in enumerate(carry)))
    leaves = docs.select(F.col(group_col).cast("string").alias("tree"), F.col(id_col).alias("id"), row_hash(columns).alias("hash"), item.alias("item"))
    nodes, stages, roots = numbered(leaves), [], None
    while True:
        blocks = materialise(rolled_up(nodes), "manifest-blocks")
        stages.append(blocks)
        upward = blocks.select("tree", F.col("block").alias("rank"), F.col("node.hash").alias("hash"), F.struct("tree", "block").alias("item"))
        if blocks.where("block > 0").limit(1).count():
            nodes = upward
        elif roots is None:
            roots = len(stages)
            nodes = numbered(upward.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("id"), "hash", "item"))
        else:
            break
    top = stages[-1].select("node.hash").first()
    rows = None
    for i in range(len(stages) - 1, -1, -1):
        rows = children_of(stages[i], rows)
        if i == roots:
            rows = rows.withColumn("subroot", F.col("hash"))
    carried = (F.col(f"item.carry{i}").alias(c) for i, c in enumerate(carry))
    return rows.select(F.col("item.id").alias(id_col), F.col("hash").alias("leaf"), "subroot", F.lit(top and top[0]).cast("string").alias("root"), "path", *carried)


def folded(leaf: str, path: str = "path") -> Column:
    """The root that follows from a row's hash and its path."""
    return F.aggregate(path, F.col(leaf), lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_hash(path: str = "path") -> Column:
    """SHA-256 of all hashes of a path, from the row to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
