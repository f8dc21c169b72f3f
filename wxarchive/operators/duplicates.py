"""Station hours stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.schema import STORED_COLUMNS

STATION_HOUR = ["usaf", "wban", "year", "month", "day", "hour"]

# DuckDB SQL for the same result, over a DuckDB view observation_archive: station hours held by
# more than one row, with the number of rows and of distinct rows.
REPEATED_OBSERVATIONS_SQL = """
WITH variants AS (
  SELECT usaf, wban, year, month, day, hour, count(*) AS n
  FROM observation_archive
  GROUP BY year, month, day, hour, temperature, dew, seaLevel, windDirection,
           windSpeed, skyCoverage, oneHrPrep, sixHrPrep, usaf, wban
)
SELECT usaf, wban, year, month, day, hour, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants
FROM variants
GROUP BY usaf, wban, year, month, day, hour
HAVING sum(n) > 1
"""


def repeated_observations(observations: DataFrame) -> DataFrame:
    """(usaf, wban, year, month, day, hour) groups holding more than one row.

    copies counts the rows, variants the distinct rows over all 14 columns.
    The rows are shuffled once, by station hour; equal rows and then station
    hours are counted within the partitions that this gives.
    """
    return (
        observations.select(*STORED_COLUMNS)
        .repartition(*STATION_HOUR)
        .groupBy(*STORED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*STATION_HOUR)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )
