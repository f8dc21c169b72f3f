"""Integer temperature readings from stored observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_integer, parse_integer
from wxarchive.schema import MISSING_VALUE

# DuckDB SQL for the same result, over a DuckDB view observation_archive: rows with an integer
# temperature other than -9999, temperature as that integer.
TEMPERATURE_READINGS_SQL = f"""
SELECT year, month, day, hour, t AS temperature, wban, usaf
FROM (SELECT *, {duckdb_integer("temperature")} AS t FROM observation_archive) p
WHERE t IS NOT NULL AND t <> -9999
"""


def reading_value(temperature: Column | str = "temperature") -> Column:
    """The temperature as an integer, or null when missing (-9999) or unreadable.

    The stored text is used as is (no second trim): '+5' reads as 5 and '-0'
    as 0, while '5.0', '', words and non-ASCII digits do not read.
    """
    return F.nullif(parse_integer(temperature), F.lit(MISSING_VALUE))


def is_unreadable(temperature: Column | str = "temperature") -> Column:
    """True when the stored temperature text is not an integer text."""
    return parse_integer(temperature).isNull()


def temperature_readings(observations: DataFrame) -> DataFrame:
    """One row per observation with a usable temperature.

    Columns: year, month, day, hour, temperature (int), wban, usaf.  The
    filter runs right after the scan; only the seven needed columns are read.
    """
    return (
        observations.select(
            "year", "month", "day", "hour",
            reading_value("temperature").alias("temperature"),
            "wban", "usaf",
        )
        .where(F.col("temperature").isNotNull())
    )
