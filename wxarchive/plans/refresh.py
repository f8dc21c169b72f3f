"""Replace stored station hours by newly loaded ones, and keep a second copy of an archive up to date.

Both work on archives made of loads (:mod:`wxarchive.sources.loads`): only the
partitions that change are written, and the change shows at once or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators.duplicates import STATION_HOUR
from wxarchive.operators.requests import requested_file_manifest
from wxarchive.plans.ingest import report_missing, requested_observations, sized_requests
from wxarchive.schema import ARCHIVE_PARTITIONING, STORED_COLUMNS
from wxarchive.sources.loads import read_loads, store_load, stored_partitions


def different_observations(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Each different row of the requested files once.

    Rows are dealt by hour first, so that no task of the scan gathers all its
    different rows in memory.
    """
    wanted = requests.select("file_path").distinct()
    _, tasks = sized_requests(wanted, lines)
    loaded = requested_observations(wanted, lines).select(*STORED_COLUMNS).na.fill("", ["usaf"])
    return loaded.repartition(tasks, *STATION_HOUR).distinct()


def refresh_archive(spark: SparkSession, runs: DataFrame, files: DataFrame, lines: DataFrame, root: str) -> None:
    """Load the requested files so that their station hours replace those stored before.

    A station hour is a usaf and wban at one hour.  Where the files report it,
    all its stored rows go, and each different new row is stored once.  Other
    rows stay as they are, repeats included.  Missing files are reported and
    remove nothing.  Doing it again changes no row.
    """
    manifest = requested_file_manifest(runs, files)
    report_missing(manifest)
    fresh = different_observations(manifest.where("exists"), lines).checkpoint()
    touched = fresh.select(*ARCHIVE_PARTITIONING).distinct().checkpoint()
    stored = read_loads(spark, root, touched).alias("stored")
    hours = fresh.select(*STATION_HOUR).distinct().alias("fresh")
    same = [F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")) for c in STATION_HOUR]
    kept = stored.join(hours, same, "left_anti")
    store_load(kept.unionByName(fresh), root, replaced=touched)


def mirror_archive(spark: SparkSession, root: str, copy: str) -> DataFrame:
    """Bring the archive ``copy`` to what ``root`` holds; returns the partitions that differed.

    Columns: year, usaf, rows_before, rows_after (0 where a side lacks the
    partition).  Partitions are compared by the digests kept with each load, so
    only differing ones are read and written.
    """
    digest = F.struct("rows", "sum_a", "sum_b").alias
    ours = stored_partitions(spark, root).select(*ARCHIVE_PARTITIONING, digest("ours"))
    theirs = stored_partitions(spark, copy).select(*ARCHIVE_PARTITIONING, digest("theirs"))
    compared = ours.join(theirs, ARCHIVE_PARTITIONING, "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
    rows = lambda side: F.coalesce(F.col(f"{side}.rows"), F.lit(0).cast("long"))
    differing = compared.select(*ARCHIVE_PARTITIONING, rows("theirs").alias("rows_before"), rows("ours").alias("rows_after")).checkpoint()
    if not differing.isEmpty():
        store_load(read_loads(spark, root, differing), copy, replaced=differing)
    return differing
