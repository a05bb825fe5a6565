"""A Merkle manifest of a table: one root that vouches for every row.

The rows of a source are the leaves of its tree, in order of their ids.  As
long as a tree has several nodes, every three neighbours (the last run may have
fewer) become their hash.  What remains vouches for the source, and the
sources' nodes form one more tree in the same way.

Only every few levels are stored.  A row's proof needs its siblings of all
levels on the way to the root: each aligned subtree between two stored levels
is built anew from the nodes stored below it, in the task that needs it, and
dropped again once its siblings are given out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

FANOUT = 3
# Levels from one stored level to the next; a subtree has up to 243 nodes below.
STEP = 5

PROOF = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each as its length in UTF-8 bytes, a
    colon and itself; a null is a hyphen."""
    parts = []
    for v in values:
        s = v.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")))
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(
        F.concat(s.left, node, s.right).cast("binary"), 256))


def height(n: int) -> int:
    """Levels between ``n`` nodes and the root of their tree."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def subtree(nodes: list[str], size: int) -> list[list[str]]:
    """``nodes``, one aligned subtree's of a level with ``size`` nodes, and the
    levels above them, up to the next stored level or the root."""
    built = [nodes]
    for _ in range(min(STEP, height(size))):
        below = built[-1]
        built.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest()
                      for i in range(0, len(below), FANOUT)])
    return built


def siblings(built: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and its ancestors in their runs."""
    steps = []
    for level in built[:-1]:
        first = place - place % FANOUT
        steps.append(("".join(level[first:place]), "".join(level[place + 1:first + FANOUT])))
        place //= FANOUT
    return steps


def number_leaves(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves``, stored, with ``place`` (from 0, by ``order``) in their
    ``tree`` and ``size``, the tree's number of leaves.

    One tree may hold most rows: they are sorted in ranges, and a row's place
    follows from its place in the range and the sizes of the ranges before.
    """
    ranged = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("range", F.spark_partition_id()), "manifest-ranges")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("size", F.sum("n").over(Window.partitionBy("tree"))).drop("n"))
    return stored(ranged.join(ranges, ["tree", "range"])
                  .withColumn("place", F.col("at") - F.col("first") + F.col("before"))
                  .drop("range", "at", "first", "before"), "manifest-leaves")


def _by_subtree(nodes: DataFrame, task: Callable, schema: str) -> DataFrame:
    """Run ``task`` on tables in which each aligned subtree is whole and in order."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            keys = list(zip(table["tree"].to_pylist(), table["block"].to_pylist()))
            cut = keys.index(keys[-1]) if keys else 0
            if cut:
                yield from task(table.slice(0, cut)).to_batches()
            held = table.slice(cut)
        if held is not None and len(held):
            yield from task(held).to_batches()

    return (nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(whole, schema))


def _rows_by_subtree(table: pa.Table, *names: str) -> Iterator[tuple[tuple, list[tuple]]]:
    rows = zip(*(table[n].to_pylist() for n in ("tree", "block", *names)))
    return ((key, list(some)) for key, some in groupby(rows, lambda r: r[:2]))


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FANOUT ** STEP}"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees (tree, place, size, node), from the leaves
    to where every tree has one node; finished trees are not carried on."""
    def tops(table: pa.Table) -> pa.Table:
        found = [(*key, -(-rows[0][2] // FANOUT ** STEP),
                  subtree([r[3] for r in rows], rows[0][2])[-1][0])
                 for key, rows in _rows_by_subtree(table, "size", "node")]
        return pa.table(list(map(pa.array, zip(*found))), names=["tree", "place", "size", "node"])

    levels = [leaves.select("tree", "place", "size", "node")]
    while not (unfinished := levels[-1].where("size > 1")).isEmpty():
        levels.append(stored(_by_subtree(_with_block(unfinished), tops,
                                         "tree string, place long, size long, node string"),
                             "manifest-level"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """tree and node: what each tree ends in."""
    found = [x.where("size = 1").select("tree", "node") for x in levels]
    roots = found[0]
    for x in found[1:]:
        roots = roots.union(x)
    return roots


def add_proofs(levels: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` with subroot, their tree's root, and proof: the siblings on
    the way up, those of ``above`` (tree, subroot, proof) last."""
    def extend(table: pa.Table) -> pa.Table:
        import numpy as np

        left, right, ends, subroots = [], [], [0], []
        for _, (head, *rows) in _rows_by_subtree(table, "size", "node", "subroot", "proof"):
            beyond = [(s["left"], s["right"]) for s in head[5]]
            built = subtree([r[3] for r in rows], rows[0][2])
            for i in range(len(rows)):
                steps = siblings(built, i) + beyond
                left += [s[0] for s in steps]
                right += [s[1] for s in steps]
                ends.append(len(left))
                subroots.append(head[4])
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())],
                                           ["left", "right"])
        nodes = table.filter(pa.array(table["place"].to_numpy() >= 0)).drop_columns(["subroot", "proof"])
        return (nodes.append_column("subroot", pa.array(subroots, pa.string()))
                .append_column("proof", pa.ListArray.from_arrays(np.array(ends, np.int32), steps)))

    paths = None
    for level in [*levels[:0:-1], leaves]:
        # Each subtree's nodes follow a row with the proof of its topmost node.
        heads = level.where("size = 1").select("tree").join(above, "tree").select(
            "tree", F.lit(0).cast("long").alias("block"), "subroot", "proof")
        if paths is not None:
            heads = heads.union(paths.select("tree", "place", "subroot", "proof"))
        nodes = _with_block(level)
        schema = nodes.schema.simpleString()[7:-1] + f",subroot:string,proof:{PROOF}"
        paths = _by_subtree(nodes.unionByName(heads.withColumn("place", F.lit(-1).cast("long")),
                                              allowMissingColumns=True), extend, schema)
        if level is not leaves:
            paths = stored(paths, "manifest-paths")
    return paths


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", source: str = "source",
                    order: str = "doc_id") -> DataFrame:
    """``rows`` with subroot, root and proof (columns of these names are
    replaced).

    ``leaf`` holds each row's hash, as from ``leaf_hash``; within a ``source``
    rows ascend by ``order`` (nulls first), equal ones by their hash.  Sources
    ascend by their UTF-8 bytes, null first.  ``proof`` lists, level by level,
    the siblings left and right of the row's ancestors; with ``fold_proof`` it
    leads from the leaf to the root.  A lone row of a lone source has an empty
    proof and is the root itself.  An empty table gives an empty result.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A name for every tree, the null source's first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = number_leaves(rows.select(
        tree.alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("node"),
        F.struct(*names).alias("row")), "by", "node")
    levels = stored_levels(leaves)

    sources = number_leaves(tree_roots(levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), "node"), "of")
    source_levels = stored_levels(sources)
    root = tree_roots(source_levels).first()
    end = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("subroot"),
                                            F.array().cast(PROOF).alias("proof"))
    above = stored(add_proofs(source_levels, sources, end).select(
        F.col("of").alias("tree"), F.col("node").alias("subroot"), "proof"), "manifest-sources")
    return add_proofs(levels, leaves, above).select(
        "row.*", "subroot", F.lit(root and root.node).cast("string").alias("root"), "proof")
