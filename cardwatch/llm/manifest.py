"""A hash tree over a table, which shows for every row whether it is still what was recorded.

Each row is a leaf of the tree of its group, and the groups' roots are the leaves of one more tree. A
node is the SHA-256 of its two children's digests, or of the only one. Trees are built in aligned blocks
of leaves, so no task holds more than a block: the roots of the blocks are the leaves of further blocks
above, until one is left.

A row whose values have changed gets a version of the tree of its own. It shares every node that the
change doesn't reach and copies only those above the leaf, first within the block and then along the
blocks above, whose other nodes were handed down with the block.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.sinks.staging import stage

# Names the tree over the groups; groups' names begin with another character.
ALL = ""

NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, position long, path string, subroot string, root string"
AUDITED = "id long, leaf string, path string, subroot string, root string, folded_root string, verified boolean"


def audit_rows(
    rows: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    present: dict[str, str] | None = None,
    height: int = 12,
) -> DataFrame:
    """Every row's leaf and path in the tree over ``columns``, and whether its present values agree.

    ``present`` maps columns to those that hold their values of today; the others haven't changed.
    Blocks have up to 2 ** ``height`` leaves.

    Returns ``id``; ``leaf``, the digest of the recorded values; ``path``, the way from the leaf to the
    root, one step after each comma, each with the sibling's digest and a ``|`` where the node itself
    goes; ``subroot`` of the group and ``root`` of all; ``folded_root``, the root that the present values
    give; and ``verified``, whether it is the recorded one.

    Within a group, rows are ordered by id, then by digest, nulls first. Null and empty values differ.
    Repeated rows are leaves of their own, and rows without a group form one. An empty table has no root
    and gives no rows.
    """
    today = [(present or {}).get(c, c) for c in columns]
    leaves = rows.select(
        # In this form, groups sort as their names do in UTF-8, and null comes first.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
        F.col(id_col).cast("long").alias("id"),
        row_digest(columns).alias("digest"),
        (row_digest(today) if present else F.lit(None).cast("string")).alias("present"),
    ).withColumn("present", F.when(F.col("present") != F.col("digest"), F.col("present")))
    leaves = _numbered(leaves, "id", "digest", "present")
    levels = _levels(leaves, height)
    groups = _numbered(levels[-1].select(F.lit(ALL).alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    above = _levels(groups, height)
    top = above[-1].select("tree", "position", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    # From the top down, every block learns the way from its root to the top.
    paths = _handed_down(above[1:-1], top, height)
    subroots = _in_blocks(groups, paths, height, _group_paths, PATHS)
    return _in_blocks(leaves, _handed_down(levels[1:-1], subroots, height), height, _audit, AUDITED)


def row_digest(columns: list[str] | tuple[str, ...]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, ``-`` for null."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``position`` in its tree, from 0, and the tree's ``size``.

    Nodes are sorted over all tasks. A task's nodes follow each other, so only the nodes that earlier
    tasks have of the same tree need to be added.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ordered = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("nth", F.monotonically_increasing_id())
    ordered = stage(ordered, "manifest-leaves").withColumn("task", F.shiftright("nth", 33))
    runs = ordered.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count("nth").alias("run"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("run").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("run").over(tree).alias("size")
    )
    placed = ordered.join(runs, ["tree", "task"])
    return placed.select(*nodes.columns, (F.col("nth") + F.col("shift")).alias("position"), "size")


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of these, until each tree has one node."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = levels[-1].select("tree", "position", "size", "digest")
        blocks = nodes.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")
        levels.append(stage(blocks.applyInArrow(lambda block: _root(_Block(block, height)), NODES), "manifest-level"))
        largest = -(-largest >> height)
    return levels


def _handed_down(levels: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    for nodes in reversed(levels):
        paths = _in_blocks(nodes, paths, height, _node_paths, PATHS)
    return paths


def _in_blocks(nodes: DataFrame, paths: DataFrame, height: int, work, schema: str) -> DataFrame:
    """Run ``work`` on each block of nodes together with the path of the block's root."""
    blocks = nodes.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")
    # The key columns get identities of their own, as both sides may come from the same table.
    above = paths.select(F.col("tree").alias("tree"), F.col("position").alias("block"), "path", "subroot", "root")
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(lambda block, top: work(_Block(block, height), top.to_pylist()[0]), schema)


class Node(NamedTuple):
    """A node of a block; ``left`` and ``right`` are None where there is no child."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def parent(left: Node, right: Node | None) -> Node:
    return Node(_digest(left.digest + (right.digest if right else "")), left, right)


def tree(digests: list[str], height: int) -> Node:
    """The root, ``height`` levels above the leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(height):
        nodes = [parent(*(nodes[i : i + 2] + [None])[:2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def version(node: Node, height: int, leaf: int, digest: str) -> Node:
    """The root of a version with another leaf; all nodes that aren't above the leaf are shared."""
    if not height:
        return Node(digest)
    if leaf >> (height - 1) & 1:
        return parent(node.left, version(node.right, height - 1, leaf, digest))
    return parent(version(node.left, height - 1, leaf, digest), node.right)


def path_from(node: Node, height: int, leaf: int) -> str:
    """The steps from a leaf to the root of its block."""
    steps = []
    for level in reversed(range(height)):
        if leaf >> level & 1:
            steps.append(f"{node.left.digest}|,")
            node = node.right
        else:
            steps.append(f"|{node.right.digest if node.right else ''},")
            node = node.left
    return "".join(reversed(steps))


def fold(digest: str, path: str) -> str:
    """The digest at the end of a path that begins with this one."""
    for step in path.split(",")[:-1]:
        digest = _digest(step.replace("|", digest))
    return digest


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class _Block:
    """The columns of a block in the order of its leaves, and the tree over them."""

    def __init__(self, block: pa.Table, height: int):
        self.columns = block.sort_by("position").to_pydict()
        size = self.columns["size"][0]
        self.height = min(height, (size - 1).bit_length())
        self.blocks = -(-size >> height)
        self.root = tree(self.columns["digest"], self.height)

    def paths(self, above: str) -> list[str]:
        return [path_from(self.root, self.height, i) + above for i in range(len(self.columns["digest"]))]


def _root(block: _Block) -> pa.Table:
    nodes = block.columns
    return _table([(nodes["tree"][0], nodes["block"][0], block.blocks, block.root.digest)], NODES)


def _node_paths(block: _Block, top: dict) -> pa.Table:
    nodes = zip(block.columns["tree"], block.columns["position"], block.paths(top["path"]))
    return _table([(*node, top["subroot"], top["root"]) for node in nodes], PATHS)


def _group_paths(block: _Block, top: dict) -> pa.Table:
    """As ``_node_paths``, for the roots of groups: each path goes on from the top of the group's own tree."""
    groups = zip(block.columns["group"], block.paths(top["path"]), block.columns["digest"])
    return _table([(group, 0, path, digest, top["root"]) for group, path, digest in groups], PATHS)


def _audit(block: _Block, top: dict) -> pa.Table:
    leaves, rows = block.columns, []
    columns = zip(leaves["id"], leaves["digest"], leaves["present"], block.paths(top["path"]))
    for i, (row, leaf, present, path) in enumerate(columns):
        root = fold(version(block.root, block.height, i, present).digest, top["path"]) if present else top["root"]
        rows.append((row, leaf, path, top["subroot"], top["root"], root, root == top["root"]))
    return _table(rows, AUDITED)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], schema=pa.schema(fields))
