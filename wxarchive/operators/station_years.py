"""How complete a station's year is, and when its extreme temperatures were read.

Both start by condensing the archive to one row per station, year and time
(month, day, hour), with a partial aggregate before the shuffle.  The calendar
then bounds a station-year to 12 x 31 x 24 rows however often it reported, so
the steps after that never meet a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import hours_in_year, in_calendar
from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.readings import reading_value, temperature_readings

_TEMPERATURE = duckdb_integer("temperature")
_LEAP = "(year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0))"

# DuckDB SQL for the same result, over a DuckDB view observation_archive: different hours observed
# per year and usaf against the hours of that year.
STATION_YEAR_COVERAGE_SQL = f"""
WITH times AS (
  SELECT year, usaf, month, day, hour,
         coalesce(bool_or({_TEMPERATURE} <> -9999), false) AS has_reading
  FROM observation_archive
  GROUP BY year, usaf, month, day, hour
),
checked AS (
  SELECT *, hour BETWEEN 0 AND 23 AND month BETWEEN 1 AND 12 AND day >= 1
            AND day <= CASE WHEN month IN (4, 6, 9, 11) THEN 30 WHEN month <> 2 THEN 31
                            WHEN {_LEAP} THEN 29 ELSE 28 END AS real
  FROM times
),
counted AS (
  SELECT year, usaf, count(*) FILTER (real) AS hours_observed,
         count(*) FILTER (real AND has_reading) AS hours_with_temperature,
         CAST(CASE WHEN {_LEAP} THEN 8784 ELSE 8760 END AS INTEGER) AS hours_in_year
  FROM checked GROUP BY year, usaf
)
SELECT *, hours_observed / hours_in_year AS coverage FROM counted
"""

# DuckDB SQL for the same result: each time at which a station read its highest or lowest
# temperature of a year.
YEARLY_EXTREMES_WITH_TIME_SQL = f"""
WITH readings AS (
  SELECT year, usaf, month, day, hour, {_TEMPERATURE} AS t FROM observation_archive
),
bounds AS (
  SELECT year, usaf, max(t) AS highest, min(t) AS lowest FROM readings WHERE t <> -9999 GROUP BY year, usaf
),
extremes AS (
  SELECT year, usaf, 'highest' AS extreme, highest AS t FROM bounds
  UNION ALL SELECT year, usaf, 'lowest', lowest FROM bounds
)
SELECT DISTINCT year, usaf, extreme, t AS temperature, month, day, hour
FROM extremes JOIN readings USING (year, usaf, t)
"""

_TIME = ["year", "usaf", "month", "day", "hour"]


def station_year_coverage(observations: DataFrame) -> DataFrame:
    """Hours observed per year and usaf, against the hours of the year.

    A low ``coverage`` warns that a yearly maximum may have been missed.  Hours
    count once however many rows they have; dates that the year lacks, such
    as February 31, never count, but their station-year still has a row.
    """
    times = observations.groupBy(*_TIME).agg(F.max(reading_value("temperature")).alias("reading"))
    return (
        times.groupBy("year", "usaf")
        .agg(
            F.count_if(in_calendar()).alias("hours_observed"),
            F.count_if(in_calendar() & F.col("reading").isNotNull()).alias("hours_with_temperature"),
        )
        .withColumn("hours_in_year", hours_in_year(F.col("year")))
        .withColumn("coverage", F.col("hours_observed") / F.col("hours_in_year"))
    )


def yearly_extremes_with_time(observations: DataFrame) -> DataFrame:
    """Every time at which a station read its highest or its lowest temperature of a year.

    Ties are all listed, each time once.  When all readings are equal, each
    time stands under both extremes.  Station-years without readings have no row.
    """
    times = temperature_readings(observations).groupBy(*_TIME).agg(
        F.max("temperature").alias("highest"), F.min("temperature").alias("lowest")
    )
    station_year = Window.partitionBy("year", "usaf")
    bounds = times.select(
        "*", F.max("highest").over(station_year).alias("top"), F.min("lowest").over(station_year).alias("bottom")
    )
    extremes = F.array(
        F.when(F.col("highest") == F.col("top"), F.struct(F.lit("highest").alias("extreme"), F.col("top").alias("temperature"))),
        F.when(F.col("lowest") == F.col("bottom"), F.struct(F.lit("lowest").alias("extreme"), F.col("bottom").alias("temperature"))),
    )
    return bounds.select(*_TIME, F.inline(F.array_compact(extremes))).select(
        "year", "usaf", "extreme", "temperature", "month", "day", "hour"
    )
