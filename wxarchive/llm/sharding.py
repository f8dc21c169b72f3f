"""Deal records into shards of nearly equal size by range.

Records are ordered by a hash of their group, so members of a group lie
together.  A sample in which long records are more likely gives the splitters
that cut this order into many ranges.  The true size of each range is then
measured, and a range that holds too much, such as one very common text, is
subdivided.  Sizes are added up over the ranges and within each of them, which
tells every record its place in the whole order, and so its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges for each shard, at least; a range should hold no more records than one task can sort.
RANGES_PER_SHARD = 8
RECORDS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 32


def _share(hashed: str) -> Column:
    """A 64-bit hash as a number from 0 to 1, 1 excluded."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(2.0**53)


def _splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """First keys of all ranges but the first: quantiles of a sample drawn by size.

    About ``SAMPLES_PER_RANGE`` records for each range are drawn, whatever the
    number of records.  One too long to be missed counts with its whole size.
    """
    step = total / (ranges * SAMPLES_PER_RANGE)
    drawn = records.where(_share("salt") < F.col("size") / step).select("key", F.greatest("size", F.lit(step)).alias("weight"))
    everything = Window.partitionBy()
    place = (F.sum("weight").over(Window.orderBy("key")) - F.col("weight")) / F.sum("weight").over(everything)
    cut = drawn.select("key", F.floor(place * ranges).alias("range")).groupBy("range").agg(F.min("key").alias("key"))
    return sorted({r["key"] for r in cut.where("range > 0").collect()})


def _range_of(key: str, splitters: list[int]) -> Column:
    """How many splitters are not above the key, by binary search."""
    halves = [2**i for i in reversed(range(len(splitters).bit_length()))]
    if not halves:
        return F.lit(0)
    bounds = F.lit(splitters)
    passed = lambda at, half: F.when(F.get(bounds, at + half - 1) <= F.col(key), half).otherwise(0)
    return F.aggregate(F.lit(halves), F.lit(0), lambda at, half: at + passed(at, half))


def shard_by_size(
    records: DataFrame, size: Column, group: Column, shards: int, records_per_range: int = RECORDS_PER_RANGE
) -> DataFrame:
    """Every record with its ``shard`` (from 0) and its ``slot`` in the shard (from 0, without gaps).

    The sizes of two shards differ by about one record at most.  Records of
    one ``group`` are neighbours and share a shard, unless it ends among them
    or the group is too large for one range.  A null size counts as 0 and null
    is a group of its own.  Repeated rows each get a place.  Columns of
    ``records`` named ``shard`` or ``slot`` are replaced.

    All columns are carried through two shuffles, so pass ids and sizes, not
    texts.  A rerun over the same files agrees.
    """
    keyed = records.select(
        F.struct("*").alias("row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(group).alias("key"),
        F.xxhash64(F.monotonically_increasing_id()).alias("salt"),
    ).checkpoint()
    n, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    total = max(total, 1)
    ranges = max(shards * RANGES_PER_SHARD, n // records_per_range)
    ranged = keyed.withColumn("range", _range_of("key", _splitters(keyed, total, ranges)))

    # One row for each range.
    measured = ranged.groupBy(F.col("range").alias("of")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    fullness = F.greatest(F.col("bytes") * ranges / total, F.col("n") / records_per_range)
    parts = F.when(fullness > 2, F.ceil(fullness)).otherwise(1)
    divided = ranged.join(F.broadcast(measured.select("of", parts.alias("parts")).checkpoint()), F.col("range") == F.col("of"))
    divided = divided.select("row", "size", "key", "salt", "range", F.floor(_share("salt") * F.col("parts")).alias("part"))

    # One row for each part of a range, with what lies before it.
    sums = divided.groupBy(F.col("range").alias("of"), F.col("part").alias("part_of")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")
    )
    earlier = Window.orderBy("of", "part_of").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    offsets = sums.select("of", "part_of", before("bytes").alias("bytes_before"), before("n").alias("n_before")).checkpoint()

    inside = Window.partitionBy("range", "part").orderBy("key", "salt").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = (
        divided.join(F.broadcast(offsets), (F.col("range") == F.col("of")) & (F.col("part") == F.col("part_of")))
        .select(
            "row",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("n_before") + F.count("*").over(inside) - 1).alias("place"),
        )
        .checkpoint()
    )
    firsts = placed.groupBy(F.col("shard").alias("of")).agg(F.min("place").alias("first"))
    kept = [F.col("row").getField(c).alias(c) for c in records.columns if c not in ("shard", "slot")]
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("of")).select(
        *kept, "shard", (F.col("place") - F.col("first")).alias("slot")
    )
