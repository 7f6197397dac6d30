"""A Merkle tree over a dataset: proofs for every row, and the tree's new versions when rows change."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import sequence_within
from .common import Scratch

BLOCK_LEVELS = 8  # of the tree that one block holds, so a block has up to fanout ** 8 nodes at its bottom
_SIDES = "array<struct<left string, right string>>"


def leaf(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                        F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


@dataclass(frozen=True)
class Block:
    """An aligned part of a persistent tree: its nodes level by level, never changed after they are built."""

    levels: list[list[str]]
    fanout: int

    @classmethod
    def build(cls, nodes: list[str], size: int, fanout: int) -> Block:
        """The part above ``nodes``, which belong to a level of ``size`` nodes: to the root, if it is near enough."""
        levels = [nodes]
        while size > 1 and len(levels) <= BLOCK_LEVELS:
            below = levels[-1]
            levels.append([_parent(*below[i:i + fanout]) for i in range(0, len(below), fanout)])
            size = -(-size // fanout)
        return cls(levels, fanout)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, index: int) -> list[dict[str, str]]:
        """What stands left and right of the path from a node to the top, level by level."""
        sides = []
        for level in self.levels[:-1]:
            first = index - index % self.fanout
            sides.append({"left": "".join(level[first:index]), "right": "".join(level[index + 1:first + self.fanout])})
            index //= self.fanout
        return sides


def copy_path(node: str, sides: list[dict[str, str]]) -> list[str]:
    """The new ancestors of a changed node; all other nodes of its version are those of the old tree."""
    copied = []
    for side in sides:
        node = _parent(side["left"], node, side["right"])
        copied.append(node)
    return copied


def _tops(fanout: int):
    """Build every block and pass on its top, which is a node of the next tier."""
    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        tree, block, size = (nodes.column(c)[0].as_py() for c in ("tree", "block", "size"))
        top = Block.build(nodes.column("node").to_pylist(), size, fanout).top
        return pa.table({"tree": [tree], "position": [block], "size": [-(-size // fanout ** BLOCK_LEVELS)],
                         "node": [top]})
    return run


def _paths(fanout: int):
    """Give each node of a block what stands beside its path up to the root: inside the block, then above it."""
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        block = Block.build(nodes.column("node").to_pylist(), nodes.column("size")[0].as_py(), fanout)
        rest = above.column("above")[0].as_py()
        paths = pa.array([block.siblings(i) + rest for i in range(nodes.num_rows)],
                         pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return nodes.select(["tree", "position"]).append_column("above", paths)
    return run


def _versions(fanout: int):
    """The proof of each leaf, and the root of the version in which only this leaf is changed."""
    def run(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        block = Block.build(leaves.column("node").to_pylist(), leaves.column("size")[0].as_py(), fanout)
        rest = above.column("above")[0].as_py()
        proofs, copies, roots = [], [], []
        for i, (old, new) in enumerate(zip(leaves.column("node").to_pylist(), leaves.column("changed").to_pylist())):
            sides = block.siblings(i)
            proofs.append(sha256("".join(s["left"] + s["right"] for s in sides + rest).encode()).hexdigest())
            path = [old if new is None else new]
            path += copy_path(path[-1], sides)  # inside the block
            path += copy_path(path[-1], rest)  # in the tiers above it
            copies.append(None if new is None else path)
            roots.append(path[-1])
        return (leaves.select(["id", "tree", "node"]).append_column("proof_sha256", pa.array(proofs, pa.string()))
                .append_column("copied", pa.array(copies, pa.list_(pa.string())))
                .append_column("version_root", pa.array(roots, pa.string())))
    return run


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {fanout ** BLOCK_LEVELS}"))


class _Forest:
    """Trees whose nodes are rows (tree, position, size of the level, node), built block by block in tiers."""

    def __init__(self, leaves: DataFrame, fanout: int, scratch: Scratch, name: str):
        self.fanout, self.scratch, self.name = fanout, scratch, name
        self.tiers = [leaves]
        largest = leaves.agg(F.max("size")).first()[0] or 0
        while largest > 1 or len(self.tiers) == 1:
            tops = _blocks(self.tiers[-1], fanout).groupBy("tree", "block").applyInArrow(
                _tops(fanout), "tree long, position long, size long, node string")
            self.tiers.append(scratch.table(tops, f"{name}-{len(self.tiers)}"))
            largest = -(-largest // fanout ** BLOCK_LEVELS)
        self.roots = self.tiers[-1].select("tree", "node")

    def down(self, above: DataFrame, last, schema: str) -> DataFrame:
        """From what stands above each root (tree, above), the paths of all leaves, handed to ``last``."""
        above = above.withColumn("position", F.lit(0).cast("long"))
        for i in range(len(self.tiers) - 2, -1, -1):
            apply, out = (last, schema) if i == 0 else (_paths(self.fanout), f"tree long, position long, above {_SIDES}")
            above = (_blocks(self.tiers[i], self.fanout).groupBy("tree", "block")
                     .cogroup(above.withColumnRenamed("position", "block").groupBy("tree", "block"))
                     .applyInArrow(apply, out))
            above = self.scratch.table(above, f"{self.name}-paths-{i}")
        return above


def build_manifest(rows: DataFrame, *, id_col: str = "doc_id", part_col: str = "lang", leaf_col: str = "leaf",
                   changed_col: str = "changed_leaf", fanout: int = 2) -> DataFrame:
    """Build a Merkle tree over the leaves of a table and the version of it that each changed leaf makes.

    The leaves of each part (a value of ``part_col``) ascend by id.  While a part has several nodes, every ``fanout``
    consecutive ones become the digest of their texts put together; the last ones may be fewer.  The roots of the
    parts, ordered by value with null first, make the top tree in the same way.

    The tree is persistent: nothing in it is changed.  A row with another leaf in ``changed_col`` makes a version of
    its own, which copies the ancestors of this leaf and shares all other nodes.  Tasks hold aligned blocks of the
    tree.  The tops of blocks are the nodes of the next tier, which is built in the same way, so a part may hold
    nearly all rows.  A version starts in the block of its leaf and goes on with what stands beside its path in the
    tiers above.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (the root of its part), ``root``, ``proof_sha256``
    (the digest of all siblings on the path to the root, from the leaf up and from left to right), ``copied`` (the nodes
    that the version with the changed leaf does not share with the tree, from the leaf to its root; null without a
    change), ``version_root`` (computed from the leaf and the siblings) and ``verified`` (whether it is the root).  Rows with equal ids are ordered by their leaves; rows without an id come first.  A null in ``changed_col``
    means no change.  Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    leaves = rows.select(rows[id_col].alias("id"), rows[part_col].cast("string").alias("part"),
                         rows[leaf_col].alias("node"), rows[changed_col].alias("changed"))
    leaves = scratch.table(sequence_within(leaves, ["part"], ["id", "node", "changed"], seq_col="position"), "leaves")
    parts = leaves.groupBy("part").agg(F.count("*").alias("size"))
    parts = scratch.table(sequence_within(parts.withColumn("top", F.lit(0).cast("long")), ["top"], ["part"],
                                          seq_col="tree"), "parts")
    leaves = leaves.join(parts, leaves["part"].eqNullSafe(parts["part"])).select(
        "id", "tree", "position", "size", "node", "changed")
    lower = _Forest(scratch.table(leaves, "numbered"), fanout, scratch, "lower")
    subroots = lower.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                  F.lit(parts.count()).cast("long").alias("size"), "node")
    upper = _Forest(scratch.table(subroots, "subroots"), fanout, scratch, "upper")
    nothing = F.array().cast(_SIDES).alias("above")
    above = upper.down(upper.roots.select("tree", nothing), _paths(fanout), f"tree long, position long, above {_SIDES}")
    out = lower.down(above.select(F.col("position").alias("tree"), "above"), _versions(fanout),
                     f"id {rows.schema[id_col].dataType.simpleString()}, tree long, node string, proof_sha256 string, "
                     "copied array<string>, version_root string")
    top = upper.roots.first()
    root = F.lit(top["node"] if top else None).cast("string")
    return out.join(lower.roots.withColumnRenamed("node", "subroot"), "tree").select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "copied",
        "version_root", (F.col("version_root") == root).alias("verified"))
