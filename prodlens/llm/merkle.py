"""A manifest that proves which rows a dataset holds: a persistent Merkle tree.

Every row is a leaf, and each group of rows (one language, say) is a tree of its own
below the root. A group's leaves are numbered and dealt into aligned blocks of
``2 ** HEIGHT``, each one small task's work; the blocks' tops are dealt into blocks again, so
no task ever holds a tree. On the way down every block is told the siblings above it.

A changed row does not rebuild anything. It makes a new version of the tree that
shares all nodes off its path with the first one: the copied ancestors inside its
block are computed there, and those above follow from the siblings already known, so
any number of versions is worked out side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from prodlens.functions.ranges import fixed_ranges
from prodlens.session import materialize

#: Levels of a block's tree: blocks of 1024 nodes.
HEIGHT = 10

NODES = "tree string, at long, total long, digest string"
ABOVE = "tree string, at long, path array<string>, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else its UTF-8 length, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within ``tree``, and ``total``, the tree's rows.

    Rows are sorted in ranges, so one tree may spread over all tasks.
    """
    ranged = fixed_ranges(rows, ["tree", *order])
    earlier = Window.partitionBy("tree").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "__pid").agg(F.count("*").alias("__n"))
    counts = counts.select("tree", "__pid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                           F.sum("__n").over(Window.partitionBy("tree")).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "__pid").orderBy(*order))
    return (ranged.withColumn("__place", place).join(counts, ["tree", "__pid"])
            .withColumn("at", F.col("__before") + F.col("__place") - 1).drop("__pid", "__before", "__place"))


def grow(foot: list[str], total: int, height: int) -> list[list[str]]:
    """All levels of a block from its foot to its top, in a tree of ``total`` nodes on the foot's level."""
    levels = [foot]
    for _ in range(min((total - 1).bit_length(), height)):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside a node's ancestors, lowest first: ``<`` and a digest on the left, ``>`` on the right.

    An ancestor that stands alone has an empty entry.
    """
    out = []
    for level in levels[:-1]:
        beside = at ^ 1
        out.append(("<" if beside < at else ">") + level[beside] if beside < len(level) else "")
        at >>= 1
    return out


def copied_path(leaf: str, path: list[str]) -> list[str]:
    """The nodes of a new version: the changed leaf and its ancestors, up to the root."""
    copies = [leaf]
    for beside in path:
        copies.append(digest(beside[1:] + copies[-1] if beside.startswith("<") else copies[-1] + beside[1:]))
    return copies


def block_top(block: pa.Table, height: int) -> pa.Table:
    """The node above a whole block."""
    block = block.sort_by("at")
    at, total = block["at"][0].as_py(), block["total"][0].as_py()
    top = grow(block["digest"].to_pylist(), total, height)[-1][0]
    return pa.table({"tree": block["tree"][:1], "at": pa.array([at >> height]), "total": pa.array([-(-total >> height)]), "digest": [top]})


def block_paths(height: int, subroots: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For every node of a block, the siblings up to the root; ``subroots`` tells that the nodes are trees' tops."""
    def paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block, upper = block.sort_by("at"), above.to_pylist()[0]
        n, nodes = block.num_rows, block["digest"].to_pylist()
        levels = grow(nodes, block["total"][0].as_py(), height)
        return pa.table({"tree": block["tree"], "at": block["at"],
                         "path": pa.array([siblings(levels, i) + upper["path"] for i in range(n)], pa.list_(pa.string())),
                         "subroot": nodes if subroots else [upper["subroot"]] * n, "root": [upper["root"]] * n})
    return paths


def leaf_rows(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """The manifest's rows for one block of leaves, with the versions that its changed leaves make.

    Every row's proof is followed up to a root, from the changed leaf if there is one.
    """
    block, upper = block.sort_by("at"), above.to_pylist()[0]
    n, leaves = block.num_rows, block["digest"].to_pylist()
    levels = grow(leaves, block["total"][0].as_py(), height)
    paths = [siblings(levels, i) + upper["path"] for i in range(n)]
    changed = block["changed"].to_pylist()
    climbed = [copied_path(new or leaf, path) for new, leaf, path in zip(changed, leaves, paths)]
    copies = [nodes if new else None for new, nodes in zip(changed, climbed)]
    return pa.table({"key": block["key"], "leaf": leaves, "subroot": [upper["subroot"]] * n, "root": [upper["root"]] * n,
                     "proof": pa.array(paths, pa.list_(pa.string())), "copied": pa.array(copies, pa.list_(pa.string())),
                     "folded": [nodes[-1] for nodes in climbed]})


def tops(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Levels of nodes, ``2 ** height`` times fewer each time, until every tree has a single one."""
    levels = [nodes]
    biggest = nodes.agg(F.max("total")).first()[0] or 0
    while biggest > 1:
        levels.append(materialize(in_blocks(levels[-1], height).applyInArrow(lambda block: block_top(block, height), NODES), "merkle"))
        biggest = -(-biggest >> height)
    return levels


def in_blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("at", height).alias("block"))


def told(nodes: DataFrame, above: DataFrame, height: int):
    """Blocks of nodes beside the row that tells what lies above each."""
    return in_blocks(nodes, height).cogroup(above.groupBy("tree", "at"))


def manifest(rows: DataFrame, columns: list[str], *, key: str = "doc_id", tree: str = "lang",
             changes: dict[str, Column] | None = None, changed: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per input row: what proves that the dataset holds it.

    ``columns`` make up the leaf. Trees are ordered by ``tree`` (null first, then by
    bytes) and leaves by ``key``, equal keys by digest. Nodes pair up; one without
    a partner is hashed alone. Where ``changed`` holds, a version of the dataset in which
    that row's columns have the values in ``changes`` is made as well.

    Result: the ``key`` column, ``leaf``, ``subroot`` of its tree, ``root``, ``proof`` (the
    siblings from the leaf to the root, see ``siblings``), ``copied`` (the version's own
    nodes from the changed leaf to its root, null for rows without a version) and ``folded``
    (the root that the proof leads to from the changed leaf, or else from the row's own; it
    equals ``root`` if the proof holds). Repeated rows are leaves of their own. An empty table gives an empty manifest.
    """
    changes = changes or {}
    new = row_digest([changes.get(c, F.col(f"`{c}`")) for c in columns])
    name = F.col(f"`{tree}`").cast("string")
    leaves = materialize(rows.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.col(f"`{key}`").alias("key"),
        row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.when(F.lit(False) if changed is None else changed, new).alias("changed")), "merkle")
    leaves = materialize(numbered(leaves, ["key", "digest"]), "merkle")
    below = tops(leaves, height)
    trees = numbered(below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    trees = materialize(trees, "merkle")
    upper = tops(trees, height)
    above = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = told(nodes.select("tree", "at", "total", "digest"), above, height).applyInArrow(block_paths(height, nodes is trees), ABOVE)
    above = trees.join(above.drop("tree"), "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "subroot", "root")
    for nodes in reversed(below[1:-1]):
        above = told(nodes, above, height).applyInArrow(block_paths(height, False), ABOVE)
    schema = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof array<string>, copied array<string>, folded string"
    found = told(leaves, above, height).applyInArrow(lambda block, top: leaf_rows(block, top, height), schema)
    return found.withColumnRenamed("key", key)
