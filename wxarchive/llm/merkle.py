"""Merkle trees over the rows of a table, with a proof for every row.

The rows of each group are the leaves of a binary tree, and the roots of the
groups are the leaves of one more.  A node is labelled with the interval of
leaf ranks that it covers, so no node stores links: an ancestor is a node whose
interval contains one's own, and a sibling covers what is left of the parent's
interval when one's own is taken away.

Levels are taken ten at a time.  The nodes of ten levels below one ancestor lie
in one row, found by the start of their interval, so each join with the
ancestors crosses ten levels at once and no row ever holds more than 1,024
leaves.  Everything is computed by column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.joins import sized_small_side

LEVELS = 10
# Ancestors sent whole to every task; each carries its path, a few thousand bytes.
MAX_BROADCAST_PATHS = 10_000
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of some columns of a row: each as its length in bytes, ``:`` and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column) -> Column:
    """The siblings' digests one after the other, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


class _Tier(NamedTuple):
    """Ten levels of all trees; ``blocks`` has a row for each ancestor at their top."""

    level: int  # of the lowest nodes
    blocks: DataFrame  # tree, leaves, start, members (first, digest, row)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their rank ``first`` in their tree and the tree's number of ``leaves``; no tree is sorted in one task."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # Numbers rise without gaps within a partition; a row here is a tree's part of one partition.
    runs = ordered.groupBy(F.col("tree").alias("of"), F.shiftright("at", 33).alias("part")).agg(
        F.min("at").alias("start"), F.count("*").alias("n")
    )
    upto = F.sum("n").over(Window.partitionBy("of").orderBy("part"))
    runs = runs.select(
        "of", "part", (upto - F.col("n") - F.col("start")).alias("shift"), F.sum("n").over(Window.partitionBy("of")).alias("leaves")
    )
    here = (F.col("tree") == F.col("of")) & (F.shiftright("at", 33) == F.col("part"))
    return ordered.join(sized_small_side(runs), here).select(
        "tree", "leaves", (F.col("at") + F.col("shift")).alias("first"), "digest", "row"
    )


def _widths(level: int) -> Column:
    """Leaves under a node of each level from ``level`` on that has a level above it in its tree."""
    return F.filter(F.lit([2**i for i in range(level, level + LEVELS)]), lambda width: width < F.col("leaves"))


def _levels(level: int) -> Column:
    """Digests of the nodes in a block, level by level from the lowest."""

    def above(nodes: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
        return F.transform(pairs, lambda i: digest(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))))

    lowest = F.transform("members", lambda m: m["digest"])
    return F.aggregate(
        _widths(level), F.array(lowest), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1))))
    )


def _grow(leaves: DataFrame) -> tuple[list[_Tier], DataFrame]:
    """All tiers from the lowest, and the root of each tree."""
    tiers, nodes, level = [], leaves, 0
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while level == 0 or 2**level < most:
        start = F.shiftright("first", level + LEVELS)
        members = F.sort_array(F.collect_list(F.struct("first", "digest", "row")))
        blocks = nodes.groupBy("tree", "leaves", start.alias("start")).agg(members.alias("members")).checkpoint()
        tiers.append(_Tier(level, blocks))
        top = F.element_at(F.element_at(_levels(level), -1), 1)
        first = F.col("members")[0]["first"]
        nodes = blocks.select("tree", "leaves", first.alias("first"), top.alias("digest"), F.lit(0).alias("row"))
        level += LEVELS
    return tiers, nodes


def _steps(member: Column, levels: Column, start: Column, level: int) -> Column:
    """Siblings of a member and of its ancestors within the block, as what stands before and after each."""

    def siblings_at(width: Column, i: Column) -> Column:
        # The node covers ``width`` ranks and its parent twice as many; the rest is the sibling's.
        is_second = member["first"] % (2 * width) >= width
        here = ((member["first"] - start) / width).cast("int")
        node = lambda at: F.coalesce(F.get(F.get(levels, i), at), F.lit(""))
        return F.struct(
            F.when(is_second, node(here - 1)).otherwise("").alias("before"),
            F.when(is_second, "").otherwise(node(here + 1)).alias("after"),
        )

    return F.transform(_widths(level), siblings_at)


def _descend(tiers: list[_Tier], above: DataFrame) -> DataFrame:
    """Every leaf with its path; ``above`` has one row (of, at, top) for each tree, and top.path leads on from its root."""
    for tier in reversed(tiers):
        inside = tier.blocks.withColumn("levels", _levels(tier.level)).join(
            sized_small_side(above, MAX_BROADCAST_PATHS), (F.col("tree") == F.col("of")) & (F.col("start") == F.col("at"))
        )
        start = F.col("members")[0]["first"]
        path = lambda m: F.concat(_steps(m, F.col("levels"), start, tier.level), F.col("top.path"))
        found = inside.select("tree", "top", F.explode(F.transform("members", lambda m: F.struct(m.alias("node"), path(m).alias("path")))).alias("x"))
        nodes = found.select("tree", "x.node.*", F.col("top").withField("path", F.col("x.path")).alias("top"))
        above = nodes.select(F.col("tree").alias("of"), F.shiftright("first", tier.level).alias("at"), "top")
    return nodes


def merkle_proofs(rows: DataFrame, leaf: str, tree: str, order: str, into: str = "proof") -> DataFrame:
    """Every row with a struct column ``into``: the root of its tree, the common root, and the path there.

    ``leaf`` names the column with the digest of a row, ``tree`` the column
    whose values have a tree each, and ``order`` the one that orders the leaves
    of a tree; null comes first in both.  Of rows with the same ``order``, the
    smaller digest comes first, and repeated rows are leaves of their own.
    Two nodes at a time make the one above; a last one without partner is
    digested alone.  The trees' roots are joined likewise, ordered by ``tree``.

    ``path`` is an array with the digests ``before`` and ``after`` the node at
    each level, empty where there is none: see :func:`fold` and
    :func:`siblings`.  An empty table gives no row.  A column named ``into``
    is replaced.
    """
    # Null comes first, and is no empty text.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(
        name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")
    ).withColumn("copy", F.monotonically_increasing_id()).checkpoint()
    tiers, roots = _grow(_ranked(leaves, ["key", "digest", "copy"]))

    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest").checkpoint()
    upper_tiers, root = _grow(_ranked(subroots, ["row"]))
    start = root.select(
        F.col("tree").alias("of"),
        F.lit(0).cast("long").alias("at"),
        F.struct(F.col("digest").alias("root"), F.array().cast(STEPS).alias("path")).alias("top"),
    )
    above = _descend(upper_tiers, start).select(
        F.col("row").alias("of"), F.lit(0).cast("long").alias("at"), F.col("top").withField("subroot", F.col("digest")).alias("top")
    )
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c != into]
    proof = F.struct("top.subroot", "top.root", "top.path").alias(into)
    return _descend(tiers, above).select(*kept, proof)
