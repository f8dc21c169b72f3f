"""Mix the documents of many sources to target weights.

The mix takes a share of all words, split over the sources by weight.  A
source above its share gives only some of its documents, one below it repeats
them, up to a limit.  Which documents a source gives is decided by a hash of
their id against a threshold, so no source is ever sorted: words are summed
by source and hash bucket, the bucket in which the budget runs out is found,
and only that bucket is split further.

A few very long documents could make a source miss its target by their whole
length.  They are budgeted first, and the other documents make up what the
long ones took too much or too little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.joins import sized_small_side

WORD = r"[^\x20\x09-\x0D]+"

# Bits of the 63-bit document hash that remain below each level of buckets.
LEVELS = (47, 0)
# Documents longer than this many times their source's mean are budgeted first.
LONG = 4


def word_count(text: Column) -> Column:
    """Words separated by ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int
) -> DataFrame:
    """Per source: its size and target, and the length from which its documents count as long.

    Sources take the weights in turn, in code-point order with null last.
    The targets are ``level * weight``, cut off at ``max_copies`` times the
    source's size, where ``level`` is such that they add up to ``share`` of
    all sizes.  This is one row per source; documents are summed before it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double")).withColumn(
        "cap", F.lit(float(max_copies)) * F.col("source_size")
    )
    # By rising level at which a source reaches its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levelled = (
        weighted.withColumn("budget", F.lit(share) * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    )
    # The first source below its cap sets the level of all that follow it.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least(common["level"] * F.col("weight"), F.col("cap")))
    return levelled.select(
        "source",
        "source_size",
        target.alias("target"),
        (LONG * F.col("source_size") / F.col("n_docs")).alias("long_from"),
    )


def _last_hash(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the largest hash whose documents still fit ``left`` words of the budget.

    ``sizes`` holds source, hash and size, ``budgets`` source and left.  Each
    level sums only the bucket that the one before left open, down to single
    hashes; the document at the boundary is taken if that comes nearer.
    """
    opened = budgets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("bucket"), "left")
    above = 63
    for below in LEVELS:
        inside = sizes.join(
            sized_small_side(opened.select("of", "bucket", "left")),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", above) == F.col("bucket")),
        )
        by_hash = Window.partitionBy("of").orderBy("bucket")
        opened = (
            inside.groupBy("of", F.shiftright("hash", below).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("left").alias("left"))
            .withColumn("upto", F.sum("size").over(by_hash))
            .where((F.col("upto") - F.col("size") <= F.col("left")) & (F.col("left") < F.col("upto")))
            .select("of", "bucket", (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "size")
        )
        above = below
    nearer = F.col("left") * 2 >= F.col("size")
    return opened.select("of", F.when(nearer, F.col("bucket")).otherwise(F.col("bucket") - 1).alias("last"))


def _spend(sizes: DataFrame, budgets: DataFrame, max_copies: int) -> DataFrame:
    """Per source (as ``of``): copies of each document, and the last hash whose documents get one more."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("all"))
    budget = F.greatest(F.col("budget"), F.lit(0.0))
    copies = F.least(F.floor(budget / F.col("all")), F.lit(max_copies)).cast("long")
    plan = (
        totals.join(budgets, F.col("source").eqNullSafe(F.col("of")))
        .select("source", "all", copies.alias("copies"), budget.alias("budget"))
        .withColumn("left", F.when(F.col("copies") < max_copies, F.col("budget") - F.col("copies") * F.col("all")).otherwise(0.0))
    )
    last = _last_hash(sizes, plan)
    return sized_small_side(
        plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "copies", F.coalesce("last", F.lit(-1)).alias("last")
        )
    )


def _words_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source (as ``s``), the words that a plan of :func:`_spend` takes."""
    copies = F.col("copies") + (F.col("hash") <= F.col("last")).cast("long")
    planned = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return planned.groupBy(F.col("of").alias("s")).agg(F.sum(F.col("size") * copies).alias("taken"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
    into: str = "mix",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Every row of ``docs`` with a struct column ``into``: size, source_size, target, copies.

    ``copies`` is how often the mix takes the document (0 to ``max_copies``),
    ``target`` the words aimed at for its source.  The choice depends only on
    ids, sizes and sources, so a rerun agrees.  Rows that share an id within a
    source are taken together; null is a source of its own.  Documents of size
    0 weigh nothing and are not taken.  A column named ``into`` is replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 1)
    sizes = docs.select(F.col(source).alias("source"), key.alias("hash"), size.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, max_copies).withColumnRenamed("source", "of").checkpoint()

    sized = sizes.where("size > 0").join(sized_small_side(targets), F.col("source").eqNullSafe(F.col("of")))
    long_part = sized.where(F.col("size") > F.col("long_from")).select("source", "hash", "size")
    usual_part = sized.where(F.col("size") <= F.col("long_from")).select("source", "hash", "size")

    # Long documents get the same share of their words as the whole source.
    long_sizes = long_part.groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("long_size"))
    long_budget = targets.join(long_sizes, F.col("of").eqNullSafe(F.col("s"))).select(
        "of", (F.col("target") * F.col("long_size") / F.col("source_size")).alias("budget")
    )
    long_plan = _spend(long_part, long_budget, max_copies)
    usual_budget = targets.join(_words_taken(long_part, long_plan), F.col("of").eqNullSafe(F.col("s")), "left").select(
        "of", (F.col("target") - F.coalesce("taken", F.lit(0))).alias("budget")
    )
    usual_plan = _spend(usual_part, usual_budget, max_copies)

    def plan_of(plan: DataFrame, name: str) -> DataFrame:
        return plan.select(F.col("of").alias(f"{name}_of"), F.struct("copies", "last").alias(name))

    plans = (
        targets.join(plan_of(long_plan, "long"), F.col("of").eqNullSafe(F.col("long_of")), "left")
        .join(plan_of(usual_plan, "usual"), F.col("of").eqNullSafe(F.col("usual_of")), "left")
        .select("of", "source_size", "target", "long_from", "long", "usual")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), key.alias("hash"), size.alias("size"))
    chosen = F.when(F.col("size") > F.col("long_from"), F.col("long")).otherwise(F.col("usual"))
    copies = chosen["copies"] + (F.col("hash") <= chosen["last"]).cast("long")
    mixed = rows.join(sized_small_side(plans), F.col("source").eqNullSafe(F.col("of"))).select(
        "row",
        F.struct(
            "size",
            "source_size",
            "target",
            F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
        ).alias("mixed"),
    )
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != into]
    return mixed.select(*kept, F.col("mixed").alias(into))
