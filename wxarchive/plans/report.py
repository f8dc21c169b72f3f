"""Yearly temperature reports over the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.aggregates import yearly_max_temperature
from wxarchive.operators.requests import check_year_range, validate_year_queries
from wxarchive.plans.ingest import INGESTED_OBSERVATIONS_SQL, IngestPlan, ingest_station_files
from wxarchive.sources.archive import read_archive, read_archive_years, scan_year_range
from wxarchive.workspace import keep_report

log = logging.getLogger(__name__)

# At most this many year buckets per request in the range join.
_MAX_BUCKETS_PER_REQUEST = 1024

_FIRST = duckdb_integer("first_year")
_LAST = duckdb_integer("last_year")
_TEMPERATURE = duckdb_integer("temperature")

# DuckDB SQL for the same result, over DuckDB views year_queries and observation_archive: yearly
# station maxima for every year inside each valid request's range.
YEARLY_TEMPERATURE_REPORT_SQL = f"""
WITH requests AS (
  SELECT query_id, {_FIRST} AS f, {_LAST} AS l FROM year_queries
),
valid AS (SELECT * FROM requests WHERE f IS NOT NULL AND l IS NOT NULL AND f <= l),
maxima AS (
  SELECT year, usaf, max(t) AS max_temperature
  FROM (SELECT year, usaf, {_TEMPERATURE} AS t FROM observation_archive)
  WHERE t <> -9999
  GROUP BY year, usaf
)
SELECT v.query_id, m.year, m.usaf, m.max_temperature
FROM valid v JOIN maxima m ON m.year BETWEEN v.f AND v.l
"""


# DuckDB SQL for the same result, over ingest_runs, station_files, station_lines and
# observation_archive: yearly station maxima over the archive after ingest.
INGEST_AND_REPORT_SQL = f"""
WITH archive AS (
  SELECT year, usaf, temperature FROM observation_archive
  UNION ALL
  SELECT year, usaf, temperature FROM ({INGESTED_OBSERVATIONS_SQL}) i
)
SELECT year, usaf, max(t) AS max_temperature
FROM (SELECT year, usaf, {_TEMPERATURE} AS t FROM archive) p
WHERE t <> -9999
GROUP BY year, usaf
"""


def yearly_temperature_report(
    queries: DataFrame, observations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Maxima per request, year and usaf for every valid year-range request.

    Returns ``(report, refused)`` where refused holds the invalid requests
    with their status.  The maxima are aggregated once (one row per
    station-year) and saved to the shared checkpoint folder.  The range
    condition becomes an equi-join on year buckets: each request is expanded
    into at most a fixed number of buckets clipped to the archive's year span,
    so neither side is broadcast without a bound and no cross product forms.
    """
    verdicts = validate_year_queries(queries)
    refused = verdicts.where(F.col("status") != "ok")
    valid = verdicts.where(F.col("status") == "ok").select(
        "query_id", F.col("first_year").alias("lo"), F.col("last_year").alias("hi")
    )
    schema = "query_id bigint, year int, usaf string, max_temperature int"
    empty = observations.sparkSession.createDataFrame([], schema)
    # Only years inside some valid request are aggregated; on a partitioned
    # archive this bound becomes a partition filter of the scan.
    wanted = valid.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if wanted is None or wanted["lo"] is None:
        return empty, refused
    in_requests = observations.where(F.col("year").between(wanted["lo"], wanted["hi"]))
    maxima = yearly_max_temperature(in_requests).checkpoint()
    span = maxima.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    if span is None or span["lo"] is None:
        return empty, refused
    width = (span["hi"] - span["lo"]) // _MAX_BUCKETS_PER_REQUEST + 1
    start = F.greatest(F.col("lo"), F.lit(span["lo"]))
    stop = F.least(F.col("hi"), F.lit(span["hi"]))

    def bucket(c):
        return F.floor((c.cast("long") - F.lit(span["lo"])) / F.lit(width)).cast("int")

    requests = valid.where(start <= stop).select(
        "query_id", "lo", "hi", F.explode(F.sequence(bucket(start), bucket(stop))).alias("bucket")
    )
    years = maxima.select("year").distinct().withColumn("bucket", bucket(F.col("year")))
    request_years = requests.join(years, "bucket").where(F.col("year").between(F.col("lo"), F.col("hi")))
    report = request_years.join(maxima, "year").select("query_id", "year", "usaf", "max_temperature")
    return report, refused


# DuckDB SQL for the same result, over a DuckDB view observation_archive: yearly station maxima of
# the years 2018 to 2018 (the default range of the range report).
YEARLY_MAX_IN_2018_SQL = f"""
SELECT year, usaf, max(t) AS max_temperature
FROM (SELECT year, usaf, {_TEMPERATURE} AS t FROM observation_archive WHERE year BETWEEN 2018 AND 2018) p
WHERE t <> -9999
GROUP BY year, usaf
"""


def yearly_max_in_range(observations: DataFrame, first: str | int, last: str | int) -> DataFrame:
    """Yearly station maxima for one inclusive year range given by a caller.

    The bounds are checked first (ValueError when not integers or reversed);
    on a partitioned archive the range becomes a partition filter, so only
    the requested years are read.
    """
    lo, hi = check_year_range(first, last)
    return yearly_max_temperature(scan_year_range(observations, lo, hi))


def yearly_max_in_range_of_archive(
    spark: SparkSession, root: str, first: str | int, last: str | int
) -> DataFrame:
    """As :func:`yearly_max_in_range`, reading only the requested years of an archive root."""
    lo, hi = check_year_range(first, last)
    return yearly_max_temperature(read_archive_years(spark, root, lo, hi))


def report_refused(refused: DataFrame) -> int:
    """Store all refused requests with their reason, and log where the list is."""
    count, path = keep_report(refused, "refused-requests")
    if count:
        log.warning("%d year-range requests were refused; they are listed with their reason in %s", count, path)
    return count


def ingest_and_report(
    spark: SparkSession,
    runs: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    archive_root: str,
) -> tuple[DataFrame, IngestPlan]:
    """Ingest every request, then yearly station maxima over the whole archive."""
    plan = ingest_station_files(spark, runs, files, lines, archive_root)
    return yearly_max_temperature(read_archive(spark, archive_root)), plan
