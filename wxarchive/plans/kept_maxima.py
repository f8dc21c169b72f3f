"""Yearly maxima that are kept up to date while ingest runs append to the archive.

The report is kept as its changes: which run raised the maximum of a station's
year, from what and to what.  The highest value of a station's year is its
maximum now.  New runs are taken in batches.  A batch is first written down,
then its rows are appended as one load, then its changes are stored; a stopped
batch goes on at the step where it was, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxarchive.operators.aggregates import yearly_max_temperature
from wxarchive.operators.readings import reading_value
from wxarchive.operators.requests import requested_file_manifest
from wxarchive.plans.ingest import plan_ingest, report_missing, requested_observations
from wxarchive.sources.loads import has_load, read_loads, store_load
from wxarchive.workspace import exists

_CHANGES = "batch int, run_id long, year int, usaf string, previous_max int, max_temperature int"


def start_report(spark: SparkSession, archive_root: str, report_root: str) -> None:
    """Begin the report with the maxima of what the archive holds."""
    maxima = yearly_max_temperature(read_loads(spark, archive_root))
    first = maxima.select(F.lit(None).cast("long").alias("run_id"), "year", "usaf", F.lit(None).cast("int").alias("previous_max"), "max_temperature")
    first.write.parquet(f"{report_root}/changes/batch=0")


def maximum_changes(spark: SparkSession, report_root: str) -> DataFrame:
    """Every maximum that a run has set or raised: run_id, year, usaf, previous_max, max_temperature."""
    return spark.read.schema(_CHANGES).parquet(f"{report_root}/changes").where("run_id IS NOT NULL").drop("batch")


def kept_maxima(spark: SparkSession, report_root: str) -> DataFrame:
    """The report as of the last finished batch: year, usaf, max_temperature."""
    changes = spark.read.schema(_CHANGES).parquet(f"{report_root}/changes")
    return changes.groupBy("year", "usaf").agg(F.max("max_temperature").alias("max_temperature"))


def run_changes(runs: DataFrame, files: DataFrame, lines: DataFrame, before: DataFrame) -> DataFrame:
    """Which maxima each run raises when the runs are taken in order of started_at, then run_id.

    ``before`` holds the maxima that they start from.  Each file is read once,
    however many runs request it; only its maxima meet the runs.
    """
    requests = requested_file_manifest(runs, files).where("exists").select("run_id", "file_path").distinct()
    rows = requested_observations(requests, lines, carry=["file_path"])
    by_file = (
        rows.withColumn("reading", reading_value("temperature"))
        .where(F.col("reading").isNotNull())
        .groupBy("file_path", "year", "usaf")
        .agg(F.max("reading").alias("highest"))
    )
    ordered = runs.select("run_id", F.struct("started_at", "run_id").alias("turn")).distinct()
    by_run = requests.join(ordered, "run_id").join(by_file, "file_path").groupBy("run_id", "turn", "year", "usaf").agg(F.max("highest").alias("highest"))
    start = before.select(
        F.lit(None).cast("long").alias("run_id"), F.lit(None).cast(by_run.schema["turn"].dataType).alias("turn"), "year", "usaf",
        F.col("max_temperature").alias("highest"),
    )
    # One row for each run that touches a station's year; the start comes first.
    earlier = Window.partitionBy("year", "usaf").orderBy(F.asc_nulls_first("turn")).rowsBetween(Window.unboundedPreceding, -1)
    compared = by_run.unionByName(start).withColumn("previous_max", F.max("highest").over(earlier))
    raised = F.col("run_id").isNotNull() & (F.col("previous_max").isNull() | (F.col("highest") > F.col("previous_max")))
    return compared.where(raised).select("run_id", "year", "usaf", "previous_max", F.col("highest").alias("max_temperature"))


def apply_runs(spark: SparkSession, runs: DataFrame, files: DataFrame, lines: DataFrame, archive_root: str, report_root: str) -> None:
    """Ingest the runs that the report does not know yet, and add their changes to it.

    Known runs are left out, so a repeated call changes nothing.  A batch that
    was stopped is finished first.
    """
    batches, schema = f"{report_root}/batches", "run_id long, batch int"
    known = spark.read.schema(schema).parquet(batches) if exists(spark, batches) else spark.createDataFrame([], schema)
    last = known.agg(F.max("batch")).first()[0] or 0
    new = runs.select("run_id").distinct().join(known, "run_id", "left_anti").withColumn("batch", F.lit(last + 1)).checkpoint()
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(batches)
        known, last = spark.read.schema(schema).parquet(batches), last + 1
    # Only the last two batches can be unfinished: one that was stopped, and the new one.
    for batch in range(max(1, last - 1), last + 1):
        changes = f"{report_root}/changes/batch={batch}"
        if exists(spark, f"{changes}/_SUCCESS"):
            continue
        here = runs.join(known.where(F.col("batch") == batch), "run_id", "left_semi")
        if not has_load(spark, archive_root, f"batch {batch}"):
            plan = plan_ingest(here, files, lines)
            report_missing(plan.manifest)
            store_load(plan.dealt, archive_root, label=f"batch {batch}", clustered=True)
        run_changes(here, files, lines, kept_maxima(spark, report_root)).write.mode("overwrite").parquet(changes)
