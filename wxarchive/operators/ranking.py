"""Per station-year ranking of temperature readings.

A window over all readings of a station-year would sort them in one task, so a
station holding a large share of the archive would pin that task.  Therefore:

* rank = 1 + number of readings of the same year and usaf with a strictly
  higher temperature.  Readings are pre-aggregated to (year, usaf,
  temperature, n) with a partial aggregate, the running count runs over those
  few distinct temperatures, and the ranks join back on all three keys.  The
  ranks are counted first and broadcast only within a fixed bound; otherwise
  the join shuffles and the skew-join rule splits hot partitions.
* the hottest observations are the rows of rank 1.  Spark applies that limit in
  every task before the shuffle, so only each task's own hottest rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.joins import sized_small_side
from wxarchive.operators.readings import reading_value, temperature_readings
from wxarchive.schema import STORED_COLUMNS

_TEMPERATURE = duckdb_integer("temperature")

# DuckDB SQL for the same result, over a DuckDB view observation_archive: every reading with its
# rank among the readings of the same year and usaf, hottest first.
TEMPERATURE_RANK_SQL = f"""
WITH readings AS (
  SELECT year, month, day, hour, {_TEMPERATURE} AS temperature, wban, usaf
  FROM observation_archive
)
SELECT year, month, day, hour, temperature, wban, usaf,
       CAST(rank() OVER (PARTITION BY year, usaf ORDER BY temperature DESC) AS INTEGER) AS rank
FROM readings
WHERE temperature IS NOT NULL AND temperature <> -9999
"""

# DuckDB SQL for the same result: stored rows whose temperature equals the yearly maximum of their
# year and usaf, with rank 1.
HOTTEST_OBSERVATIONS_SQL = f"""
WITH parsed AS (
  SELECT *, {_TEMPERATURE} AS t FROM observation_archive
),
readings AS (SELECT * FROM parsed WHERE t IS NOT NULL AND t <> -9999),
maxima AS (SELECT year, usaf, max(t) AS m FROM readings GROUP BY year, usaf)
SELECT r.year, r.month, r.day, r.hour, r.temperature, r.dew, r.seaLevel,
       r.windDirection, r.windSpeed, r.skyCoverage, r.oneHrPrep, r.sixHrPrep,
       r.usaf, r.wban, CAST(1 AS INTEGER) AS rank
FROM readings r JOIN maxima x ON r.year = x.year AND r.usaf = x.usaf AND r.t = x.m
"""

_KEYS = ["year", "usaf", "temperature"]


def temperature_rank(observations: DataFrame) -> DataFrame:
    """Each reading with its rank in its station-year, hottest first.

    Ties share a rank and leave gaps (100, 100, 90 rank 1, 1, 3); wban does
    not split groups.  Every reading is kept, repeats included.
    """
    readings = temperature_readings(observations)
    per_value = readings.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n"))
    hotter = (
        Window.partitionBy("year", "usaf")
        .orderBy(F.desc("temperature"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_value.select(
        *_KEYS, (F.coalesce(F.sum("n").over(hotter), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return readings.join(sized_small_side(ranks), _KEYS).select(
        "year", "month", "day", "hour", "temperature", "wban", "usaf", "rank"
    )


def hottest_observations(observations: DataFrame) -> DataFrame:
    """Every stored row tying for its station's highest reading of its year.

    Output: the 14 stored columns (temperature as stored text) and rank = 1.
    Rows with missing or unreadable temperatures never match.
    """
    hottest_first = Window.partitionBy("year", "usaf").orderBy(F.desc("_reading"))
    return (
        observations.withColumn("_reading", reading_value("temperature"))
        .where(F.col("_reading").isNotNull())
        .withColumn("rank", F.rank().over(hottest_first))
        .where(F.col("rank") == 1)
        .select(*STORED_COLUMNS, "rank")
    )
