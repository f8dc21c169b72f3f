"""SQL access: stored observations and clean readings as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.operators.readings import temperature_readings

OBSERVATIONS_VIEW = "observations"
READINGS_VIEW = "temperature_readings"

# The yearly maximum question asked in SQL against the readings view.
YEARLY_MAX_OVER_VIEWS_SQL = f"""
SELECT year, usaf, max(temperature) AS max_temperature
FROM {READINGS_VIEW}
GROUP BY year, usaf
"""


def register_views(observations: DataFrame) -> None:
    """Expose the archive as ``observations`` and its readings as ``temperature_readings``."""
    observations.createOrReplaceTempView(OBSERVATIONS_VIEW)
    temperature_readings(observations).createOrReplaceTempView(READINGS_VIEW)


def sql_over_views(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """Register the views and answer the yearly maximum query in SQL."""
    register_views(observations)
    return spark.sql(YEARLY_MAX_OVER_VIEWS_SQL)


# The same question for one year, with the year as a named parameter marker
# (bound by Spark, never spliced into the text).
YEAR_MAX_OVER_VIEWS_SQL = f"""
SELECT year, usaf, max(temperature) AS max_temperature
FROM {READINGS_VIEW}
WHERE year = :year
GROUP BY year, usaf
"""


def year_max_over_views(spark: SparkSession, observations: DataFrame, year: int) -> DataFrame:
    """Register the views and answer the yearly maximum for one year in SQL."""
    register_views(observations)
    return spark.sql(YEAR_MAX_OVER_VIEWS_SQL, args={"year": int(year)})
