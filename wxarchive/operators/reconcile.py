"""The archive held against the raw station files, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.operators.duplicates import STATION_HOUR
from wxarchive.operators.validate import VALID_OBSERVATIONS_SQL
from wxarchive.schema import STORED_COLUMNS

STATION_YEAR = ["usaf", "wban", "year"]

# DuckDB SQL for the same result, over station_lines and observation_archive: the set of distinct
# rows of each station hour on either side, compared and counted per station and year.
RECONCILE_ARCHIVE_SQL = f"""
WITH raw AS (
  SELECT usaf, wban, year, month, day, hour,
         list_sort(list(DISTINCT [temperature, dew, seaLevel, windDirection, windSpeed,
                                  skyCoverage, oneHrPrep, sixHrPrep])) AS variants
  FROM ({VALID_OBSERVATIONS_SQL}) v GROUP BY ALL
), stored AS (
  SELECT usaf, wban, year, month, day, hour,
         list_sort(list(DISTINCT [temperature, dew, seaLevel, windDirection, windSpeed,
                                  skyCoverage, oneHrPrep, sixHrPrep])) AS variants
  FROM observation_archive GROUP BY ALL
), sides AS (
  SELECT *, 1 AS is_raw FROM raw UNION ALL SELECT *, 0 FROM stored
), hours AS (
  SELECT usaf, wban, year, month, day, hour, max(is_raw) = 1 AS in_raw, min(is_raw) = 0 AS in_archive,
         count(DISTINCT variants) > 1 AS differs
  FROM sides GROUP BY usaf, wban, year, month, day, hour
)
SELECT usaf, wban, year,
       count(*) FILTER (in_raw) AS raw_hours,
       count(*) FILTER (in_archive) AS archive_hours,
       count(*) FILTER (NOT in_archive) AS missing_hours,
       count(*) FILTER (NOT in_raw) AS extra_hours,
       count(*) FILTER (in_raw AND in_archive AND differs) AS changed_hours
FROM hours GROUP BY usaf, wban, year
"""


def reconcile_archive(raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Per station and year: hours on each side, on one side only, and stored differently.

    Both sides hold stored observations; repeated rows change nothing, and a
    null wban is a station of its own.  Instead of a join, the rows of both
    sides are grouped together: a row that only one side holds marks its hour
    as changed.  The rows are shuffled once, by hour, which serves both the
    different rows and the hours; only counts move after that.
    """
    sides = raw.select(*STORED_COLUMNS, F.lit(True).alias("in_raw"), F.lit(False).alias("in_archive")).union(
        archive.select(*STORED_COLUMNS, F.lit(False), F.lit(True))
    )
    rows = sides.repartition(*STATION_HOUR).groupBy(*STORED_COLUMNS).agg(
        F.bool_or("in_raw").alias("in_raw"), F.bool_or("in_archive").alias("in_archive")
    )
    hours = rows.groupBy(*STATION_HOUR).agg(
        F.bool_or("in_raw").alias("in_raw"),
        F.bool_or("in_archive").alias("in_archive"),
        F.bool_or(F.col("in_raw") != F.col("in_archive")).alias("differs"),
    )
    return hours.groupBy(*STATION_YEAR).agg(
        F.count_if("in_raw").alias("raw_hours"),
        F.count_if("in_archive").alias("archive_hours"),
        F.count_if(~F.col("in_archive")).alias("missing_hours"),
        F.count_if(~F.col("in_raw")).alias("extra_hours"),
        F.count_if(F.col("in_raw") & F.col("in_archive") & F.col("differs")).alias("changed_hours"),
    )
