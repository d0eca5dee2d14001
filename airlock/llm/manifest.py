"""A Merkle manifest: one digest for a whole dataset, and a witness for each row.

A row's digest is a leaf.  In each tree (one for every value of a column) every
eight consecutive nodes become the digest of their concatenation, level by
level, until one node is left; the trees' last nodes form a tree of their own.
A row's witness holds the other nodes of its run at each level, so anyone can
compute the dataset's root from the row and its witness alone.

Leaves are appended in order, as a stream.  A new node starts its witness with
the nodes that its open run already has, and each node that completes later
extends the witnesses in that run.  Aligned blocks of leaves are appended by
separate tasks; the digests of the blocks are then appended the same way, and
what they add to their witnesses goes to the blocks' leaves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.operators.positions import with_positions, written

#: Nodes that one parent stands for.
RUN = 8
#: Levels of a block, which one task builds: it has up to RUN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4
#: Hexadecimal digits of a digest.
DIGITS = 64

#: For each level: how many nodes of the run stand before the row's own, and the others' digests in order.
WITNESS = "array<struct<place:int,others:string>>"


def leaf(*columns: Column) -> Column:
    """The digest of a row: ``-`` for each null, else the value's length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with its witness."""

    def parent(node: Column, level: Column) -> Column:
        split = level["place"] * DIGITS
        after = F.substring(level["others"], split + 1, F.length(level["others"]))
        return F.sha2(F.concat(F.substring(level["others"], F.lit(1), split), node, after), 256)

    return F.aggregate(witness, leaf, parent)


class Node:
    """A node and its part of the witness of every leaf below it."""

    __slots__ = ("digest", "place", "others", "above")

    def __init__(self, digest: str):
        self.digest = digest


class Subtree:
    """A tree that grows by appending; ``open`` holds the unfinished run of each level."""

    def __init__(self, levels: int):
        self.open: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(self, node: Node, level: int = 0) -> None:
        run = self.open[level]
        node.place, node.others = len(run), [other.digest for other in run]
        for other in run:
            other.others.append(node.digest)
        run.append(node)
        if len(run) == RUN and level < len(self.open) - 1:
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = Node(hashlib.sha256("".join(node.digest for node in run).encode()).hexdigest())
        for node in run:
            node.above = above
        self.append(above, level + 1)

    def root(self) -> Node:
        """End the stream: runs that are still open become nodes as they are."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self.complete(level)
        return self.open[-1][0]


def _grown(block: pa.Table, most: int) -> tuple[list[Node], Subtree, int]:
    """Append a block's nodes; ``size`` says how many nodes its whole tree has on this level."""
    size, levels = block["size"][0].as_py(), 0
    while levels < most and size > 1:
        size, levels = -(-size // RUN), levels + 1
    tree, nodes = Subtree(levels), [Node(digest) for digest in block["digest"].to_pylist()]
    for node in nodes:
        tree.append(node)
    return nodes, tree, levels


def _summary(block: pa.Table, most: int) -> pa.Table:
    """The one node that a block becomes."""
    root = _grown(block.sort_by("place"), most)[1].root()
    first = block.slice(0, 1)
    place, size = first["place"][0].as_py() // RUN**most, -(-first["size"][0].as_py() // RUN**most)
    return pa.table({"tree": first["tree"], "place": [place], "size": [size], "digest": [root.digest]})


def _extended(block: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Each node of a block with its witness: its own levels, then those of the block's digest."""
    block = block.sort_by("place")
    nodes, tree, levels = _grown(block, most)
    tree.root()
    outer = above["witness"][0].as_py()
    places, others = [], []
    for node in nodes:
        for _ in range(levels):
            places.append(node.place)
            others.append("".join(node.others))
            node = node.above
        places += [level["place"] for level in outer]
        others += [level["others"] for level in outer]
    steps = levels + len(outer)
    witness = pa.ListArray.from_arrays(
        pa.array(range(0, steps * len(nodes) + 1, steps) if steps else [0] * (len(nodes) + 1), pa.int32()),
        pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(others, pa.string())], ["place", "others"]),
    )
    top = pa.array([above["top"][0].as_py()] * len(nodes), pa.string())
    return block.drop_columns(["block"]).append_column("witness", witness).append_column("top", top)


def _block(levels: int) -> Column:
    return F.expr(f"place div {RUN**levels}")


def _levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes, the digests of their blocks, and so on, until every tree has one node."""
    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = found[-1].select("tree", "place", "size", "digest").groupBy("tree", _block(most))
        schema = "tree string, place long, size long, digest string"
        found.append(written(blocks.applyInArrow(lambda block: _summary(block, most), schema), "blocks"))
    return found


def _witnessed(levels: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """Hand witnesses down from the trees' last nodes (``above``) to the first of the levels."""
    for nodes in reversed(levels[:-1] or levels):
        schema = T.StructType([*nodes.schema.fields, *above.select("witness", "top").schema.fields])
        blocks = nodes.withColumn("block", _block(most)).groupBy("tree", "block")
        above = blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(lambda b, a: _extended(b, a, most), schema)
    return above


def manifest(rows: DataFrame, tree: str, order: str, leaf: str = "leaf", most: int = BLOCK_LEVELS) -> DataFrame:
    """Add to each row its ``witness``, its tree's last node ``subroot`` and the dataset's ``root``.

    Rows with equal (or null) ``tree`` form one tree, in ascending ``order``, nulls first;
    rows that tie follow their leaves.  Trees are ordered by value, null first.  Columns
    that already have the new names are replaced.  An empty table gives no rows.  One
    task builds ``most`` levels of a tree at once.
    """
    kept = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    # Null has a name of its own, before all others: grouping columns can then be joined.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    named = written(rows.select(
        F.struct(*kept).alias("row"), name.alias("tree"), F.col(order).alias("at"), F.col(leaf).alias("digest")
    ), "leaves")
    placed = with_positions(named, ["tree", "at", "digest"]).drop("at")
    trees = written(placed.groupBy("tree").agg(F.min("_pos").alias("_first"), F.count("*").alias("size")), "trees")
    leaves = placed.join(trees, "tree").withColumn("place", F.col("_pos") - F.col("_first")).drop("_pos", "_first")
    levels = _levels(leaves, most)

    subroots = with_positions(levels[-1].select(F.col("tree").alias("member"), "digest"), ["member"], "place")
    tops = _levels(subroots.withColumns({"tree": F.lit(""), "size": F.lit(trees.count())}), most)
    root = tops[-1].select("digest").first()
    nothing, first = F.array().cast(WITNESS).alias("witness"), F.lit(0).cast("long").alias("place")
    start = written(tops[-1].select("tree", first, nothing, F.lit("").alias("top")), "root")
    above = _witnessed(tops, start, most).select(F.col("member").alias("tree"), first, "witness", F.col("digest").alias("top"))
    return _witnessed(levels, written(above, "subroots"), most).select(
        "row.*", "witness", F.col("top").alias("subroot"), F.lit(root and root[0]).alias("root")
    )
