"""A manifest of a dataset as hash trees, and what its root becomes for each changed document.

Every document is a leaf.  The leaves of one language form a tree in order of
their ids, and the roots of all languages form one more tree, whose root stands
for the whole dataset.  Trees are cut into aligned blocks of 4096 neighbours, one
task works on a block at a time, and the tops of the blocks are the leaves of the
next stage.

Trees are persistent: a changed leaf makes a new version, which copies only the
leaf's ancestors and shares all other nodes.  Within a block the version is a new
top; from there it goes on along the nodes of the later stages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12
_PATH = "array<struct<sibling: string, left: boolean>>"


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


class Step(NamedTuple):
    """A sibling on the way to the root, and whether it stands on the left; '' where a node has none."""

    sibling: str
    left: bool


def digest(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def parent(*children: Node) -> Node:
    return Node(digest(*(c.digest for c in children)), children)


def tree(leaves: Sequence[str], height: int) -> Node:
    """The top node ``height`` levels above ``leaves``; a node without a neighbour gets a parent of its own."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(height):
        nodes = [parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def changed(top: Node, height: int, position: int, leaf: str) -> Node:
    """A version of the tree with another leaf at ``position``; all nodes but its ancestors are shared."""
    if not height:
        return Node(leaf)
    side = position >> (height - 1) & 1
    child = changed(top.children[side], height - 1, position, leaf)
    return parent(*top.children[:side], child, *top.children[side + 1 :])


def path(top: Node, height: int, position: int) -> list[Step]:
    """The siblings that lead from the leaf at ``position`` to ``top``, the leaf's own first."""
    steps = []
    for level in reversed(range(height)):
        side = position >> level & 1
        other = top.children[1 - side].digest if len(top.children) > 1 else ""
        steps.append(Step(other, side == 1))
        top = top.children[side]
    return steps[::-1]


def folded(node: str, steps: Sequence[Step]) -> str:
    """The root that ``node`` leads to along the given siblings."""
    return reduce(lambda below, s: digest(s.sibling, below) if s.left else digest(below, s.sibling), steps, node)


def _height(block: pa.Table, levels: int) -> int:
    """Levels of a block whose tree has ``size`` leaves in all: ``levels``, or fewer in a small tree."""
    return min(levels, (block["size"][0].as_py() - 1).bit_length())


def _block(levels: int) -> Column:
    return F.shiftright("position", levels).alias("block")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block of ``nodes`` (tree, position, size, node), as nodes of the next stage."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = -(-block["size"][0].as_py() >> levels)
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [size],
                         "node": [tree(block["node"].to_pylist(), _height(block, levels)).digest]})

    return (nodes.select("tree", "position", "size", "node").groupBy("tree", _block(levels))
            .applyInArrow(top, "tree long, position long, size long, node string"))


def _ways(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """(tree, position, top, path): where each of ``nodes`` leads, for trees of at most ``largest`` nodes."""
    if largest <= 1:
        return nodes.select("tree", "position", F.col("node").alias("top"), F.array().cast(_PATH).alias("path"))
    above = stored(_tops(nodes, levels), "manifest-blocks")

    def lead(key: tuple, block: pa.Table, way: pa.Table) -> pa.Table:
        block, height = block.sort_by("position"), _height(block, levels)
        top, (onward,) = tree(block["node"].to_pylist(), height), way["path"].to_pylist()
        steps = [[s._asdict() for s in path(top, height, i)] + onward for i in range(len(block))]
        return pa.table({"tree": block["tree"], "position": block["position"],
                         "top": way["top"].to_pylist() * len(block),
                         "path": pa.array(steps, way.schema.field("path").type)})

    ways = _ways(above, -(-largest >> levels), levels)
    return (nodes.groupBy("tree", _block(levels)).cogroup(ways.groupBy("tree", "position"))
            .applyInArrow(lead, f"tree long, position long, top string, path {_PATH}"))


def _leaf(values: Sequence[Column]) -> Column:
    """The digest of some values, each with its length in bytes before it, or '-' for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """``leaves`` with the number of their language's tree, their position in it and its size.

    Also the size of the largest tree, and the number of trees.  Rows are counted per task, so only one row
    per task and language is ever summed up in order.
    """
    order = ["lang", "id", "leaf"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("row", 33)
    runs = rows.groupBy(F.col("lang").alias("of"), task.alias("task")).agg(
        F.min("row").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("of")
    runs = stored(runs.select("of", "task", F.sum("n").over(own).alias("size"), (
        F.sum("n").over(own.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        (F.dense_rank().over(Window.orderBy("of")) - 1).cast("long").alias("tree")), "manifest-runs")
    largest, trees = runs.agg(F.max("size"), F.max("tree") + 1).first()
    placed = (rows.join(runs, F.col("lang").eqNullSafe(F.col("of")) & (task == F.col("task")))
              .withColumn("position", F.col("row") + F.col("shift")))
    return placed.drop("of", "task", "shift", "row"), largest or 0, trees or 0


def audited(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
            levels: int = BLOCK_LEVELS, id_column: str = "doc_id", lang_column: str = "lang") -> DataFrame:
    """One row per document with its leaf, its proof, and the root that the document as received gives.

    ``received`` maps a field to the column that holds its value as received; other fields are unchanged.
    ``leaf`` is the digest of ``fields``, ``subroot`` the root of the language's tree and ``root`` that of the
    dataset.  ``proof`` lists the siblings from the leaf to the root.  ``received_root`` is the root of the
    version in which this document alone is as received, and ``verified`` says whether it is the same.
    One task works on ``2 ** levels`` neighbouring leaves at a time.

    Documents without an id come first in their language, and those without a language form the first tree.
    Rows with the same id are ordered by their leaves, so repeated rows have a place each.  A null field
    differs from an empty one.  An empty table gives an empty result.
    """
    received = dict(received or {})
    leaf = _leaf([F.col(f) for f in fields])
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(r)) for f, r in received.items()], F.lit(True))
    leaves = stored(docs.select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), leaf.alias("leaf"),
        F.when(~same, _leaf([F.col(received.get(f, f)) for f in fields])).alias("received")), "manifest-digests")
    placed, largest, trees = _placed(leaves)
    nodes = placed.withColumn("node", F.col("leaf"))
    blocks = stored(_tops(nodes, levels), "manifest-blocks")
    to_subroot = stored(_ways(blocks, -(-largest >> levels), levels), "manifest-ways")
    subroots = to_subroot.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees).cast("long").alias("size"),
        F.col("top").alias("node"))
    to_root = _ways(subroots, trees, levels).select(F.col("position").alias("of"), F.col("top").alias("root"),
                                            F.col("path").alias("last"))
    ways = (to_subroot.join(to_root, F.col("tree") == F.col("of"))
            .select("tree", "position", F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path")))

    def audit(key: tuple, block: pa.Table, way: pa.Table) -> pa.Table:
        block, height = block.sort_by("position"), _height(block, levels)
        original = tree(block["leaf"].to_pylist(), height)
        onward = [Step(**s) for s in way["path"][0].as_py()]
        subroot, root = way["subroot"][0].as_py(), way["root"][0].as_py()
        shared = [s.sibling for s in onward if s.sibling]
        proofs = [[s.sibling for s in path(original, height, i) if s.sibling] + shared for i in range(len(block))]
        roots = [root if leaf is None else folded(changed(original, height, i, leaf).digest, onward)
                 for i, leaf in enumerate(block["received"].to_pylist())]
        return pa.table({
            "id": block["id"], "lang": block["lang"], "leaf": block["leaf"], "subroot": [subroot] * len(block),
            "root": [root] * len(block), "proof": pa.array(proofs, pa.list_(pa.string())), "received_root": roots,
            "verified": [r == root for r in roots]})

    kinds = {f.name: f.dataType.simpleString() for f in leaves.schema.fields}
    return (nodes.drop("node").groupBy("tree", _block(levels)).cogroup(ways.groupBy("tree", "position"))
            .applyInArrow(audit, f"id {kinds['id']}, lang {kinds['lang']}, leaf string, subroot string, root string, "
                                 "proof array<string>, received_root string, verified boolean")
            .withColumnRenamed("id", id_column))
