"""Ingest requests and year-range requests.

An ingest run asks for every (year, station) pair of its two lists, i.e. the
station-year file '<year>/<station>-<year>'.  A year-range request asks for
yearly maxima between two bounds typed as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer, parse_integer, parse_integer_text

# DuckDB SQL for the same result, over DuckDB views ingest_runs and station_files: every requested
# (run, year, station) with its file path and whether it is listed.
REQUESTED_FILE_MANIFEST_SQL = """
WITH years AS (
  SELECT run_id, unnest(years) AS file_year, stations FROM ingest_runs
),
pairs AS (
  SELECT run_id, file_year, unnest(stations) AS station FROM years
),
paths AS (
  SELECT run_id, file_year,
         CAST(file_year AS VARCHAR) || '/' || station || '-' || CAST(file_year AS VARCHAR) AS file_path,
         string_split(station, '-') AS tokens
  FROM pairs
)
SELECT run_id, file_year, tokens[1] AS usaf, tokens[2] AS wban, file_path,
       coalesce(file_path IN (SELECT file_path FROM station_files), false) AS "exists"
FROM paths
"""

_FIRST = duckdb_integer("first_year")
_LAST = duckdb_integer("last_year")

# DuckDB SQL for the same result, over a DuckDB view year_queries: the verdict on each request.
VALIDATE_YEAR_QUERIES_SQL = f"""
WITH parsed AS (
  SELECT query_id, {_FIRST} AS f, {_LAST} AS l FROM year_queries
),
judged AS (
  SELECT query_id, f, l,
         CASE WHEN f IS NULL OR l IS NULL THEN 'not_integer'
              WHEN f > l THEN 'empty_range' ELSE 'ok' END AS status
  FROM parsed
)
SELECT query_id,
       CASE WHEN status = 'ok' THEN f END AS first_year,
       CASE WHEN status = 'ok' THEN l END AS last_year,
       CASE WHEN status = 'ok' THEN TRY_CAST(CAST(l AS BIGINT) - f + 1 AS INTEGER) END AS years,
       status
FROM judged
"""


def requested_file_manifest(runs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per run and per (year, station) pair it requests, repeats kept.

    Columns: run_id, file_year, usaf, wban, file_path, exists.  The station
    text is used exactly as given; exists tells whether the path is listed.
    The listing is small next to the lines (one row per file), so the join
    with it is planned as a broadcast when its measured size allows.
    """
    pairs = (
        runs.select("run_id", F.explode("years").alias("file_year"), "stations")
        .select("run_id", "file_year", F.explode("stations").alias("station"))
    )
    year_text = F.col("file_year").cast("string")
    tokens = F.split(F.col("station"), "-")
    requested = pairs.select(
        "run_id",
        "file_year",
        F.get(tokens, 0).alias("usaf"),
        F.get(tokens, 1).alias("wban"),
        F.concat(year_text, F.lit("/"), F.col("station"), F.lit("-"), year_text).alias("file_path"),
    )
    listed = files.select("file_path").dropDuplicates().withColumn("exists", F.lit(True))
    return requested.join(listed, "file_path", "left").select(
        "run_id", "file_year", "usaf", "wban", "file_path",
        F.coalesce(F.col("exists"), F.lit(False)).alias("exists"),
    )


def validate_year_queries(queries: DataFrame) -> DataFrame:
    """Verdict on each year-range request: bounds when 'ok', else the reason.

    status is 'not_integer' when a bound is not an integer text, else
    'empty_range' when first > last, else 'ok'; years = last - first + 1.
    """
    first = parse_integer("first_year")
    last = parse_integer("last_year")
    status = (
        F.when(first.isNull() | last.isNull(), F.lit("not_integer"))
        .when(first > last, F.lit("empty_range"))
        .otherwise(F.lit("ok"))
    )
    judged = queries.select("query_id", first.alias("f"), last.alias("l"), status.alias("status"))
    ok = F.col("status") == "ok"
    span = F.col("l").cast("long") - F.col("f").cast("long") + 1
    return judged.select(
        "query_id",
        F.when(ok, F.col("f")).alias("first_year"),
        F.when(ok, F.col("l")).alias("last_year"),
        F.when(ok, span.try_cast("int")).alias("years"),
        "status",
    )


def check_year_range(first: str | int, last: str | int) -> tuple[int, int]:
    """Parse and check one year range given by a caller; raise ValueError if invalid."""
    lo = parse_integer_text(str(first)) if not isinstance(first, int) else first
    hi = parse_integer_text(str(last)) if not isinstance(last, int) else last
    if lo is None or hi is None:
        raise ValueError(f"year range bounds must be integers: {first!r}, {last!r}")
    if lo > hi:
        raise ValueError(f"empty year range: {lo} > {hi}")
    return lo, hi
