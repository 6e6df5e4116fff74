"""A Merkle manifest of a table: one digest proves every row, and each changed row gets a version of the tree.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of
FANOUT until one node is left, the group's root; the groups' roots are hashed
the same way to the root of the table.

The tree is persistent: a changed leaf makes a new version that copies only its
ancestors and shares every other node.  Work is cut into aligned blocks of
BLOCK leaves, whose nodes depend on nothing outside.  Blocks are the leaves of
the levels above, so every level is a distributed table.  On the way back down each block
learns the siblings on its path to the root; with them a version that starts in
the block continues through all upper levels in the same task.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NODES = "tree string, place long, size long, digest binary"
PATHS = "key string, tree string, place long, path array<binary>, subroot binary, root binary"
PROOFS = ("key long, leaf binary, subroot binary, root binary, proof_sha256 binary, "
          "copied array<binary>, folded_root binary")


def row_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of a row: each value behind its length in bytes, a null as ``-``."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _placed(nodes: DataFrame, job: str) -> DataFrame:
    """Number the nodes of each tree from 0 by key and digest (``place``), with their count (``size``).

    The rows are sorted in ranges, so a tree that holds most rows is spread over
    many tasks; a small table says where each range of a tree starts.
    """
    order = ["tree", "key", "digest"]
    rows = materialize(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)), f"{job}-sorted")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size")), f"{job}-ranges")
    return rows.join(starts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("start")).drop("row", "range", "start")


def _levels(nodes: list[bytes], whole: bool) -> list[list[bytes]]:
    """A block's nodes from its leaves up to one node; a block that is a ``whole`` tree needs no further level."""
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([sha256(b"".join(below[i:i + FANOUT])).hexdigest().encode() for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[bytes]], leaf: int) -> list[bytes]:
    """For each level of a block, what stands left and right of the leaf's ancestor in its run."""
    path = []
    for nodes in levels[:-1]:
        start = leaf - leaf % FANOUT
        path += [b"".join(nodes[start:leaf]), b"".join(nodes[leaf + 1:start + FANOUT])]
        leaf //= FANOUT
    return path


def copied_nodes(leaf: bytes, path: list[bytes]) -> list[bytes]:
    """The version of the tree in which ``leaf`` is new: its ancestors from the bottom to the root."""
    copied = []
    for left, right in zip(path[::2], path[1::2]):
        leaf = sha256(left + leaf + right).hexdigest().encode()
        copied.append(leaf)
    return copied


def _block(rows: pa.Table) -> tuple[pa.Table, list[list[bytes]]]:
    rows = rows.take(np.argsort(rows.column("place").to_numpy()))
    return rows, _levels(rows.column("digest").to_pylist(), rows.column("size")[0].as_py() <= BLOCK)


def _block_root(rows: pa.Table) -> pa.Table:
    rows, levels = _block(rows)
    first = rows.slice(0, 1).to_pylist()[0]
    return pa.table([[first["tree"]], [first["place"] // BLOCK], [-(-first["size"] // BLOCK)], [levels[-1][0]]],
                    pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())]))


def _node_paths(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block: its siblings in the block, then the block's own path."""
    rows, levels = _block(rows)
    above = above.to_pylist()[0]
    n = rows.num_rows
    return pa.table([rows.column("key"), rows.column("tree"), rows.column("place"),
                     pa.array([_siblings(levels, i) + above["path"] for i in range(n)], pa.list_(pa.binary())),
                     pa.array([above["subroot"]] * n, pa.binary()), pa.array([above["root"]] * n, pa.binary())],
                    ["key", "tree", "place", "path", "subroot", "root"])


def _leaf_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the version in which it is changed (without a change, the same tree again)."""
    rows, levels = _block(rows)
    above = above.to_pylist()[0]
    n, proofs, versions, roots = rows.num_rows, [], [], []
    for i, (leaf, changed) in enumerate(zip(levels[0], rows.column("changed").to_pylist())):
        path = _siblings(levels, i) + above["path"]
        copied = copied_nodes(changed or leaf, path)
        proofs.append(sha256(b"".join(path)).hexdigest().encode())
        versions.append(copied if changed else None)
        roots.append(copied[-1] if copied else changed or leaf)
    return pa.table([rows.column("key"), rows.column("digest"), pa.array([above["subroot"]] * n, pa.binary()),
                     pa.array([above["root"]] * n, pa.binary()), pa.array(proofs, pa.binary()),
                     pa.array(versions, pa.list_(pa.binary())), pa.array(roots, pa.binary())],
                    ["key", "leaf", "subroot", "root", "proof_sha256", "copied", "folded_root"])


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every level of blocks above them, up to one node for each tree."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        blocks = levels[-1].withColumn("block", F.expr(f"place div {BLOCK}"))
        levels.append(materialize(blocks.groupBy("tree", "block").applyInArrow(_block_root, NODES), "tree-level"))
        size = -(-size // BLOCK)
        if size <= 1:
            return levels


def _descend(nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
    """Hand every node the path of its block."""
    if "key" not in nodes.columns:
        nodes = nodes.withColumn("key", F.lit(None).cast("string"))
    return (nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
            .cogroup(above.groupBy("tree", "place")).applyInArrow(function, schema))


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Proofs of all leaves against one root, and a version of the tree for each changed leaf.

    ``leaves`` holds ``tree`` (the group, a string; null is a group of its own and comes first), ``key`` (a
    long that orders a group's leaves), ``leaf`` (hexadecimal digest) and ``changed`` (the digest after a
    change, or null).  Returns key, leaf, subroot, root, proof_sha256 (digest of
    the siblings up to the root), copied (the nodes that the changed leaf's version
    does not share with the original, bottom up; null without a change), folded_root (the root of that version, or
    the root recomputed from the unchanged leaf) and verified (whether it is the root).

    Repeated keys are ordered by digest, and equal rows are leaves of their own.  Null keys come first.  An
    empty table has no root and an empty result.
    """
    # Written first: to sort in ranges, Spark reads its input twice.
    named = materialize(leaves.select(
        F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "key",
        F.col("leaf").cast("binary").alias("digest"), F.col("changed").cast("binary").alias("changed")), "leaves")
    trees = _climb(_placed(named, "leaves"))
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    top = _climb(_placed(roots, "groups"))

    nothing = F.array().cast("array<binary>")
    above = top[-1].select("tree", "place", nothing.alias("path"), F.lit(None).cast("binary").alias("subroot"),
                           F.col("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        above = _descend(nodes, above, _node_paths, PATHS)
    above = above.join(trees[-1].select(F.col("tree").alias("key"), "digest"), "key").select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(trees[1:-1]):
        above = _descend(nodes, above, _node_paths, PATHS)
    proofs = _descend(trees[0], materialize(above, "tree-paths"), _leaf_proofs, PROOFS)
    text = {c: F.col(c).cast("string") for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")}
    return proofs.withColumns(text | {"copied": F.col("copied").cast("array<string>")}).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, grouped by language; in a third of them the text's capitals are changed."""
    docs = read_table(spark, data_dir, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0) & F.col("text").isNotNull()
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), row_digest(*before, F.col("text")).alias("leaf"),
        F.when(changed, row_digest(*before, F.translate("text", CAPITALS, CAPITALS.lower()))).alias("changed"))
    return prove_rows(leaves).select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256",
                                     "folded_root", "verified")
