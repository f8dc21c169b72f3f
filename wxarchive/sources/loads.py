"""An archive made of loads, each of which takes effect as a whole or not at all.

``<root>/data/load=<name>/year=<y>/usaf=<id>/`` holds the rows of one load as
uncompressed ORC, and the table ``<root>/loads`` one row for each partition
that a load touches.  A load adds rows to its partitions, or replaces all that
they held.  It counts from the moment its rows in ``loads`` appear, which is a
single new file; rows of a stopped load are never seen, and replaced ones stay
on disk, so a failure loses nothing.

``loads`` also holds a digest of each load's rows that does not depend on their
order.  Two archives can thus be compared without reading them.

One archive takes one writer at a time.  Reading skips replaced rows, but still
passes over them; :func:`wxarchive.sources.archive.append_to_archive` with the
result of :func:`read_loads` gives a plain archive without them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wxarchive.operators.joins import sized_small_side
from wxarchive.schema import ARCHIVE_PARTITIONING, STORED_COLUMNS, STORED_SCHEMA
from wxarchive.sources.archive import append_to_archive, empty_observations
from wxarchive.workspace import exists

_LOADS = "load string, label string, year int, usaf string, replaces boolean, rows long, sum_a decimal(38,0), sum_b decimal(38,0)"

# The folder of a load names it, so it reads as a column.
_STORED_LOADS = StructType([*STORED_SCHEMA, StructField("load", StringType())])


def _row_hash(seed: int) -> Column:
    # Hashes pass over nulls, so which columns are null is hashed too.
    nulls = [F.col(c).isNull() for c in STORED_COLUMNS]
    return F.xxhash64(F.lit(seed), *STORED_COLUMNS, *nulls)


def _hash_sum(seed: int) -> Column:
    """The exact sum of the rows' hashes; the halves are summed as integers, which costs less than adding decimals."""
    high, low = F.shiftright(_row_hash(seed), 32), _row_hash(seed).bitwiseAND(F.lit(2**32 - 1))
    return (F.sum(high).cast("decimal(20,0)") * F.lit(2**32) + F.sum(low)).cast("decimal(30,0)")


def _station(usaf: str = "usaf") -> Column:
    """Partition folders turn an empty station id into null."""
    return F.coalesce(usaf, F.lit(""))


def _loads(spark: SparkSession, root: str) -> DataFrame:
    """Every partition of every load that still counts."""
    if not exists(spark, f"{root}/loads"):
        return spark.createDataFrame([], _LOADS)
    since = F.max(F.when(F.col("replaces"), F.col("load"))).over(Window.partitionBy(*ARCHIVE_PARTITIONING))
    every = spark.read.schema(_LOADS).parquet(f"{root}/loads").withColumn("since", since)
    return every.where("since IS NULL OR load >= since").drop("since")


def has_load(spark: SparkSession, root: str, label: str) -> bool:
    """Whether a load with this label has taken effect."""
    return exists(spark, f"{root}/loads") and not spark.read.schema(_LOADS).parquet(f"{root}/loads").where(F.col("label") == label).isEmpty()


def stored_partitions(spark: SparkSession, root: str) -> DataFrame:
    """One row for each year and usaf that holds rows: their number and a digest (sum_a, sum_b)."""
    summed = _loads(spark, root).groupBy(*ARCHIVE_PARTITIONING).agg(*(F.sum(c).alias(c) for c in ("rows", "sum_a", "sum_b")))
    return summed.where("rows > 0")


def read_loads(spark: SparkSession, root: str, partitions: DataFrame | None = None) -> DataFrame:
    """All rows of the archive, or those of some ``partitions`` (year, usaf), in stored column order.

    Only loads that hold rows of these partitions are opened.
    """
    live = _loads(spark, root).where("rows > 0").select("load", *ARCHIVE_PARTITIONING)
    if partitions is not None:
        wanted = partitions.select("year", _station().alias("usaf"))
        live = live.join(wanted, ARCHIVE_PARTITIONING, "left_semi")
    live = live.checkpoint()
    names = sorted(r["load"] for r in live.select("load").distinct().collect())
    if not names:
        return empty_observations(spark)
    folders = [f"{root}/data/load={name}" for name in names]
    rows = spark.read.schema(_STORED_LOADS).option("basePath", f"{root}/data").orc(folders)
    return rows.withColumn("usaf", _station()).join(sized_small_side(live), ["load", *ARCHIVE_PARTITIONING], "left_semi").select(*STORED_COLUMNS)


def store_load(
    rows: DataFrame, root: str, *, replaced: DataFrame | None = None, label: str | None = None, clustered: bool = False
) -> None:
    """Add ``rows`` to the archive as one load.

    With ``replaced`` (year, usaf), these partitions then hold only rows of
    this load, or none; ``rows`` must not touch others.  ``label`` is a name to
    ask for with :func:`has_load`.  ``clustered`` is as in
    :func:`wxarchive.sources.archive.append_to_archive`.
    """
    spark = rows.sparkSession
    earlier = spark.read.schema(_LOADS).parquet(f"{root}/loads").agg(F.max("load")).first()[0] if exists(spark, f"{root}/loads") else None
    name = f"{int(earlier.split('-')[0]) + 1 if earlier else 1:08d}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/data/load={name}"
    append_to_archive(rows, folder, clustered=clustered)
    written = spark.read.schema(STORED_SCHEMA).orc(folder).withColumn("usaf", _station())
    touched = written.groupBy(*ARCHIVE_PARTITIONING).agg(
        F.count("*").alias("rows"), _hash_sum(1).alias("sum_a"), _hash_sum(2).alias("sum_b")
    )
    if replaced is not None:
        touched = replaced.select("year", _station().alias("usaf")).distinct().join(touched, ARCHIVE_PARTITIONING, "left")
        touched = touched.na.fill(0)
    entries = touched.select(
        F.lit(name).alias("load"), F.lit(label).cast("string").alias("label"), *ARCHIVE_PARTITIONING,
        F.lit(replaced is not None).alias("replaces"), "rows", "sum_a", "sum_b",
    )
    # One file, so that all partitions change at the same moment.
    entries.coalesce(1).write.mode("append").parquet(f"{root}/loads")
