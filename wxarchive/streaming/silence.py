"""Stations that have stopped sending, watched while their lines stream in.

After each micro-batch, the latest observation of every station is written as
a small table, and stations more than a day behind the latest of all are
reported.  Both tables are named after the batch, so a batch that is repeated
after a stop replaces its own output: nothing is reported twice.

Lines may come in any order and however late, since no watermark drops them.
A batch's lines are condensed to one row per station before they meet the
table, which grows with the stations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxarchive.functions.calendar import days_before_year, duckdb_in_calendar, hour_of_year, in_calendar
from wxarchive.functions.text import duckdb_integer, leading_segment, parse_integer
from wxarchive.operators.validate import VALID_OBSERVATIONS_SQL, valid_observations
from wxarchive.workspace import exists

SILENT_HOURS = 24
_LATEST = "batch long, usaf string, at long, year int, month int, day int, hour int"

# DuckDB SQL for the same result, over a DuckDB view station_lines: stations whose latest observation
# is over a day behind the latest of all, once every line has streamed in.
SILENT_STATIONS_SQL = f"""
WITH timely AS (
  SELECT v.usaf, v.year, v.month, v.day, v.hour,
         make_timestamp(v.year, v.month, 1, v.hour, 0, 0) + to_days(v.day - 1) AS seen
  FROM ({VALID_OBSERVATIONS_SQL.replace("SELECT", "SELECT file_path,", 1)}) v
  WHERE {duckdb_in_calendar("v.year", "v.month", "v.day", "v.hour")}
    AND v.year = {duckdb_integer("split_part(file_path, '/', 1)")}
),
latest AS (SELECT usaf, max(seen) AS seen, arg_max((year, month, day, hour), seen) AS t FROM timely GROUP BY usaf)
SELECT usaf, t[1] AS last_year, t[2] AS last_month, t[3] AS last_day, t[4] AS last_hour,
       date_diff('hour', seen, (SELECT max(seen) FROM latest)) AS silent_hours
FROM latest WHERE silent_hours > {SILENT_HOURS}
"""


def latest_observations(lines: DataFrame) -> DataFrame:
    """The latest time (at, year, month, day, hour) that each usaf observed, by valid lines of its file's own year."""
    rows = valid_observations(lines, carry=["file_path"])
    timely = rows.where(in_calendar() & (F.col("year") == parse_integer(leading_segment("file_path"))))
    at = days_before_year(F.col("year")) * 24 + hour_of_year()
    latest = timely.groupBy("usaf").agg(F.max(F.struct(at.alias("at"), "year", "month", "day", "hour")).alias("latest"))
    return latest.select("usaf", "latest.*")


def _behind(latest: DataFrame) -> DataFrame:
    """Stations of a table of latest observations that are silent."""
    newest: Column = F.lit(latest.agg(F.max("at")).first()[0]).cast("long")
    return latest.withColumn("silent_hours", newest - F.col("at")).where(F.col("silent_hours") > SILENT_HOURS)


def _known(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Latest observations as of the last finished batch, or of the last one before a given batch."""
    every = spark.read.schema(_LATEST).parquet(f"{root}/latest") if exists(spark, f"{root}/latest") else spark.createDataFrame([], _LATEST)
    earlier = every if before is None else every.where(F.col("batch") < before)
    last = earlier.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == (-1 if last is None else last)).drop("batch")


def watch_stations(lines: DataFrame, root: str, *, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume, with the same ``root``) the watch over streamed lines (file_path, value).

    Under ``root`` lie the checkpoint, the stations' latest observations and
    the silences reported by each batch.
    """

    def after_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        both = _known(spark, root, before=number).unionByName(latest_observations(batch))
        newest = both.groupBy("usaf").agg(F.max(F.struct("at", "year", "month", "day", "hour")).alias("latest"))
        newest.select("usaf", "latest.*").write.mode("overwrite").parquet(f"{root}/latest/batch={number}")
        silent = _behind(spark.read.parquet(f"{root}/latest/batch={number}"))
        earlier = reported_silences(spark, root).where(F.col("batch") < number).select("usaf", "at")
        silent.join(earlier, ["usaf", "at"], "left_anti").write.mode("overwrite").parquet(f"{root}/reported/batch={number}")

    writer = lines.writeStream.foreachBatch(after_batch).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def reported_silences(spark: SparkSession, root: str) -> DataFrame:
    """Every silence reported so far, with the batch that noticed it and how long it was then."""
    schema = f"{_LATEST}, silent_hours long"
    if not exists(spark, f"{root}/reported"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/reported")


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations that are silent as of the last finished batch, with their latest observation."""
    last = [F.col(part).alias(f"last_{part}") for part in ("year", "month", "day", "hour")]
    return _behind(_known(spark, root)).select("usaf", *last, "silent_hours")
