"""Yearly station maxima and row counts over stored observations.

All of these are hash aggregations: Spark runs a partial aggregate before the
shuffle, so a station that holds a large share of the rows sends one partial
row per task, not its raw rows, across the network.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.readings import is_unreadable, reading_value, temperature_readings

log = logging.getLogger(__name__)

# Integer value of the stored temperature text in DuckDB SQL (null if unreadable).
_TEMPERATURE = duckdb_integer("temperature")

# DuckDB SQL for the same result, over a DuckDB view named observation_archive: yearly station
# maxima of integer temperatures other than -9999.
YEARLY_MAX_TEMPERATURE_SQL = f"""
SELECT year, usaf, max(t) AS max_temperature
FROM (SELECT year, usaf, {_TEMPERATURE} AS t FROM observation_archive)
WHERE t <> -9999
GROUP BY year, usaf
"""

# DuckDB SQL for the same result: row count per archived year.
YEAR_ROW_COUNT_SQL = """
SELECT year, count(*) AS rows FROM observation_archive GROUP BY year
"""

# DuckDB SQL for the same result: row count per year and usaf partition.
PARTITION_ROW_COUNTS_SQL = """
SELECT year, usaf, count(*) AS rows FROM observation_archive GROUP BY year, usaf
"""

# DuckDB SQL for the same result: row count per year and month.
MONTHLY_ROW_COUNTS_SQL = """
SELECT year, month, count(*) AS rows FROM observation_archive GROUP BY year, month
"""

# DuckDB SQL for the same result: yearly maxima, leaving out every year that stores any
# temperature text that is not an integer.
STRICT_YEARLY_MAX_TEMPERATURE_SQL = f"""
WITH parsed AS (
  SELECT year, usaf, {_TEMPERATURE} AS t FROM observation_archive
),
failed AS (SELECT DISTINCT year FROM parsed WHERE t IS NULL)
SELECT year, usaf, max(t) AS max_temperature
FROM parsed
WHERE t <> -9999 AND year NOT IN (SELECT year FROM failed)
GROUP BY year, usaf
"""

# DuckDB SQL for the same result: first 20 yearly maxima ordered by year, then usaf.
RESULT_PREVIEW_SQL = f"""
SELECT * FROM ({YEARLY_MAX_TEMPERATURE_SQL}) m
ORDER BY year, usaf
LIMIT 20
"""


def yearly_max_temperature(observations: DataFrame) -> DataFrame:
    """Highest reading per year and usaf; wban is ignored, so its stations merge.

    A station-year without any reading gives no row.  Repeated rows cannot
    change a maximum.
    """
    return (
        temperature_readings(observations)
        .groupBy("year", "usaf")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def strict_yearly_max_temperature(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Yearly maxima where a year holding an unreadable temperature fails whole.

    Returns ``(maxima, failed_years)``.  One scan feeds a per-station-year
    aggregate carrying both the maximum and the count of unreadable texts, kept
    in the shared checkpoint folder so that both results read it; the
    year verdict is then a window over those few aggregated rows (one per
    station-year), never over raw observations.
    """
    per_station = observations.groupBy("year", "usaf").agg(
        F.max(reading_value("temperature")).alias("max_temperature"),
        F.count_if(is_unreadable("temperature")).alias("unreadable"),
    ).checkpoint()
    judged = per_station.withColumn(
        "year_unreadable", F.sum("unreadable").over(Window.partitionBy("year"))
    )
    maxima = judged.where(
        (F.col("year_unreadable") == 0) & F.col("max_temperature").isNotNull()
    ).select("year", "usaf", "max_temperature")
    failed = (
        per_station.groupBy("year")
        .agg(F.sum("unreadable").alias("unreadable_rows"))
        .where(F.col("unreadable_rows") > 0)
    )
    return maxima, failed


def report_failed_years(failed_years: DataFrame) -> list[tuple[int, int]]:
    """Log each failed year; the list is bounded by the number of distinct years."""
    rows = [(r["year"], r["unreadable_rows"]) for r in failed_years.orderBy("year").collect()]
    for year, count in rows:
        log.warning("year %s failed: %s stored temperatures are not integers", year, count)
    return rows


def year_row_count(observations: DataFrame) -> DataFrame:
    """Stored rows per year, repeats and unreadable measurements included."""
    return observations.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def partition_row_counts(observations: DataFrame) -> DataFrame:
    """Stored rows per (year, usaf) archive partition, all wban together."""
    return observations.groupBy("year", "usaf").agg(F.count(F.lit(1)).alias("rows"))


def monthly_row_counts(observations: DataFrame) -> DataFrame:
    """Stored rows per year and month over all stations."""
    return observations.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def result_preview(maxima: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` maxima ordered by year, then usaf (code point order).

    Spark plans this as a top-k (TakeOrderedAndProject): each task keeps its
    own best ``rows`` rows, so no full sort happens.
    """
    return maxima.orderBy("year", "usaf").limit(rows)
