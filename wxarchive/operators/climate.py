"""Summaries of the hourly archive per day and per month.

Reloads leave whole rows stored more than once, so equal rows count once.  Each
summary shuffles the rows a single time, by station and day or month; dropping
repeats and adding up then happen within those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.readings import reading_value
from wxarchive.schema import STORED_COLUMNS


def _counted(column: str) -> str:
    return f"nullif({duckdb_integer(column)}, -9999)"


# DuckDB SQL for the same result, over a DuckDB view observation_archive: one row per station and day.
DAILY_STATION_SUMMARY_SQL = f"""
WITH measured AS (
  SELECT usaf, year, month, day, hour, {_counted("temperature")} AS t, {_counted("seaLevel")} AS p,
         {_counted("windSpeed")} AS w, {_counted("oneHrPrep")} AS r
  FROM (SELECT DISTINCT * FROM observation_archive)
),
rain AS (
  SELECT usaf, year, month, day, CAST(sum(CASE WHEN r < 0 THEN 0 ELSE r END) AS BIGINT) AS precipitation
  FROM (SELECT usaf, year, month, day, hour, max(r) AS r FROM measured GROUP BY ALL)
  GROUP BY usaf, year, month, day
),
days AS (
  SELECT usaf, year, month, day, count(DISTINCT hour) AS hours_observed, min(t) AS min_temperature,
         max(t) AS max_temperature, sum(t) / count(t) AS mean_temperature,
         sum(p) / count(p) AS mean_sea_level, max(w) AS max_wind_speed
  FROM measured GROUP BY usaf, year, month, day
)
SELECT * FROM days JOIN rain USING (usaf, year, month, day)
"""

# DuckDB SQL for the same result: each month's mean temperature against that calendar month's usual one.
MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH months AS (
  SELECT usaf, year, month, count(t) AS n, sum(t) AS total
  FROM (SELECT usaf, year, month, {_counted("temperature")} AS t FROM (SELECT DISTINCT * FROM observation_archive))
  WHERE t IS NOT NULL GROUP BY usaf, year, month
),
usual AS (
  SELECT usaf, month, sum(total) / sum(n) AS normal, count(*) AS years FROM months GROUP BY usaf, month
)
SELECT usaf, year, month, n AS readings, total / n AS mean_temperature, normal AS normal_temperature,
       years AS normal_years, total / n - normal AS anomaly
FROM months JOIN usual USING (usaf, month)
"""

_DAY = ["usaf", "year", "month", "day"]
_MONTH = ["usaf", "year", "month"]


def daily_station_summary(observations: DataFrame) -> DataFrame:
    """One row per usaf and day: temperatures, pressure, strongest wind and precipitation.

    Missing and unreadable measurements do not count; a column with nothing to
    count is null.  An hour reported several times adds its highest
    precipitation once, and a negative one as 0.
    """
    temperature, pressure = reading_value("temperature"), reading_value("seaLevel")
    hours = (
        observations.select(*STORED_COLUMNS)
        .repartition(*_DAY)
        .distinct()
        .groupBy(*_DAY, "hour")
        .agg(
            F.min(temperature).alias("coldest"),
            F.max(temperature).alias("hottest"),
            F.sum(temperature).alias("temperatures"),
            F.count(temperature).alias("n_temperatures"),
            F.sum(pressure).alias("pressures"),
            F.count(pressure).alias("n_pressures"),
            F.max(reading_value("windSpeed")).alias("wind"),
            F.max(reading_value("oneHrPrep")).alias("rain"),
        )
    )
    return hours.groupBy(*_DAY).agg(
        F.count("hour").alias("hours_observed"),
        F.min("coldest").alias("min_temperature"),
        F.max("hottest").alias("max_temperature"),
        F.try_divide(F.sum("temperatures"), F.sum("n_temperatures")).alias("mean_temperature"),
        F.try_divide(F.sum("pressures"), F.sum("n_pressures")).alias("mean_sea_level"),
        F.max("wind").alias("max_wind_speed"),
        F.sum(F.when(F.col("rain") < 0, 0).otherwise(F.col("rain"))).alias("precipitation"),
    )


def monthly_temperature_anomalies(observations: DataFrame) -> DataFrame:
    """How far each month's mean temperature is from the station's usual one in that calendar month.

    The usual temperature is the mean of all readings of that calendar month
    over every archived year, the month itself included.  The window behind it
    holds one row per year.
    """
    months = (
        observations.select(*STORED_COLUMNS)
        .withColumn("reading", reading_value("temperature"))
        .where(F.col("reading").isNotNull())
        .repartition(*_MONTH)
        .distinct()
        .groupBy(*_MONTH)
        .agg(F.count("reading").alias("readings"), F.sum("reading").alias("total"))
    )
    every_year = Window.partitionBy("usaf", "month")
    normal = F.sum("total").over(every_year) / F.sum("readings").over(every_year)
    return months.select(
        *_MONTH,
        "readings",
        (F.col("total") / F.col("readings")).alias("mean_temperature"),
        normal.alias("normal_temperature"),
        F.count("year").over(every_year).alias("normal_years"),
    ).withColumn("anomaly", F.col("mean_temperature") - F.col("normal_temperature"))
