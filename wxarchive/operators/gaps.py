"""Hours that a station did not observe, and temperatures to put in their place.

Both condense the archive to its different hours before anything is sorted, so
a station's sort is bounded by the calendar, however often it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import (
    date_parts,
    days_before_year,
    duckdb_in_calendar,
    duckdb_leap,
    hour_of_year,
    hours_in_year,
    in_calendar,
)
from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.readings import reading_value
from wxarchive.schema import STORED_COLUMNS

# Every hour of every usaf and year, in DuckDB SQL over a view stations (usaf, year); h counts from January 1.
_CALENDAR = f"""
SELECT usaf, year, h, month(t) AS month, day(t) AS day, hour(t) AS hour
FROM (
  SELECT usaf, year, unnest(range(CASE WHEN {duckdb_leap()} THEN 8784 ELSE 8760 END)) AS h,
         make_timestamp(CASE WHEN {duckdb_leap()} THEN 2000 ELSE 2001 END, 1, 1, 0, 0, 0) + to_hours(h::INTEGER) AS t
  FROM stations
)
"""

# DuckDB SQL for the same result, over a DuckDB view observation_archive: each unbroken run of hours
# without a row.
OBSERVATION_GAPS_SQL = f"""
WITH stations AS (SELECT DISTINCT usaf, year FROM observation_archive),
calendar AS ({_CALENDAR}),
observed AS (SELECT DISTINCT usaf, year, month, day, hour FROM observation_archive WHERE {duckdb_in_calendar()}),
missing AS (
  SELECT *, h - row_number() OVER (PARTITION BY usaf, year ORDER BY h) AS run
  FROM calendar ANTI JOIN observed USING (usaf, year, month, day, hour)
)
SELECT year, usaf, arg_min(month, h)::INTEGER AS first_month, arg_min(day, h)::INTEGER AS first_day,
       arg_min(hour, h)::INTEGER AS first_hour, arg_max(month, h)::INTEGER AS last_month,
       arg_max(day, h)::INTEGER AS last_day, arg_max(hour, h)::INTEGER AS last_hour, count(*) AS missing_hours
FROM missing GROUP BY year, usaf, run
"""

# DuckDB SQL for the same result: a complete hourly series, with missing hours between two observed
# ones on the straight line.
FILLED_TEMPERATURES_SQL = f"""
WITH readings AS (
  SELECT usaf, year, month, day, hour, {duckdb_integer("temperature")} AS t
  FROM (SELECT DISTINCT * FROM observation_archive)
),
observed AS (
  SELECT usaf, year, month, day, hour, sum(t) / count(t) AS t FROM readings
  WHERE t <> -9999 AND {duckdb_in_calendar()} GROUP BY ALL
),
stations AS (SELECT DISTINCT usaf, year FROM observed),
numbered AS (
  SELECT c.*, t, h + 24 * (365 * (year::BIGINT - 1) + floor((year - 1) / 4)::BIGINT - floor((year - 1) / 100)::BIGINT
                           + floor((year - 1) / 400)::BIGINT) AS n
  FROM ({_CALENDAR}) c LEFT JOIN observed USING (usaf, year, month, day, hour)
),
near AS (
  SELECT *, last_value(CASE WHEN t IS NOT NULL THEN n END IGNORE NULLS) OVER past AS n0, last_value(t IGNORE NULLS) OVER past AS t0,
         first_value(CASE WHEN t IS NOT NULL THEN n END IGNORE NULLS) OVER future AS n1, first_value(t IGNORE NULLS) OVER future AS t1
  FROM numbered
  WINDOW past AS (PARTITION BY usaf ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS (PARTITION BY usaf ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT usaf, year, month::INTEGER AS month, day::INTEGER AS day, hour::INTEGER AS hour,
       CASE WHEN t IS NOT NULL THEN t ELSE t0 + (t1 - t0) * (n - n0) / (n1 - n0) END AS temperature,
       t IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AS filled,
       CASE WHEN t IS NOT NULL THEN 0 ELSE n1 - n0 END AS gap_hours
FROM near
"""


def _hour_parts(year: Column, hour: Column, prefix: str = "") -> list[Column]:
    """Month, day and hour of an hour counted from January 1."""
    month, day = date_parts(year, F.floor(hour / 24))
    return [month.alias(f"{prefix}month"), day.alias(f"{prefix}day"), (hour % 24).cast("int").alias(f"{prefix}hour")]


def observation_gaps(observations: DataFrame) -> DataFrame:
    """Every unbroken run of hours that a usaf did not observe in a year it has rows for.

    Any row observes its hour, whatever it measured; rows on dates that the
    year lacks observe nothing.  Runs end with the year.
    """
    # -1 stands for impossible dates, so that their station's year is not lost.
    hours = observations.select("year", "usaf", F.when(in_calendar(), hour_of_year()).otherwise(-1).alias("h")).distinct()
    by_time = Window.partitionBy("year", "usaf").orderBy("h")
    run = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    before = run(F.lag("h", 1, -1).over(by_time) + 1, F.col("h") - 1)
    after = F.when(F.lead("h").over(by_time).isNull(), run(F.col("h") + 1, hours_in_year(F.col("year")) - 1))
    runs = hours.select("year", "usaf", F.array(before, after).alias("runs")).select("year", "usaf", F.inline(F.array_compact("runs")))
    return runs.where("first <= last").select(
        "year",
        "usaf",
        *_hour_parts(F.col("year"), F.col("first"), "first_"),
        *_hour_parts(F.col("year"), F.col("last"), "last_"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("missing_hours"),
    )


def filled_temperatures(observations: DataFrame) -> DataFrame:
    """One row per usaf and hour of every year in which it has a reading.

    Observed hours have the mean of their readings.  Others lie on the straight
    line between the nearest earlier and later observed hour, in whatever year,
    and are marked ``filled``; before the first and after the last reading they
    are null.  ``gap_hours`` is the time between these two hours.  Rows equal
    in all stored columns count once.
    """
    reading = reading_value("temperature")
    observed = (
        observations.select(*STORED_COLUMNS)
        .where(reading.isNotNull() & in_calendar())
        .distinct()
        .groupBy("usaf", "year", hour_of_year().alias("h"))
        .agg((F.sum(reading) / F.count(reading)).alias("t"))
        .withColumn("at", days_before_year(F.col("year")) * 24 + F.col("h"))
    )
    # Each observed hour also gives the missing hours up to the next one.  Years between two
    # neighbours have no reading, so only the ends of their own years are listed.
    by_time = Window.partitionBy("usaf").orderBy("at")
    here, following = F.struct("year", "h", "t", "at"), F.lead(F.struct("year", "h", "t", "at")).over(by_time)
    near = observed.select("usaf", here.alias("a"), following.alias("b"), F.lag("at").over(by_time).isNull().alias("is_first"))
    a, b, nothing = F.col("a"), F.col("b"), F.lit(None).cast(near.schema["a"].dataType)
    last = hours_in_year(a["year"]) - 1

    def stretch(when: Column, year: Column, first: Column, until: Column, start: Column, end: Column) -> Column:
        return F.when(
            when & (first <= until),
            F.struct(year.alias("year"), F.sequence(first, until).alias("hours"), start.alias("a"), end.alias("b")),
        )

    same_year = a["year"].eqNullSafe(b["year"])
    stretches = F.array(
        stretch(F.lit(True), a["year"], a["h"], a["h"], a, a),
        stretch(same_year, a["year"], a["h"] + 1, b["h"] - 1, a, b),
        stretch(~same_year, a["year"], a["h"] + 1, last, a, b),
        stretch(~same_year & b.isNotNull(), b["year"], F.lit(0), b["h"] - 1, a, b),
        stretch(F.col("is_first"), a["year"], F.lit(0), a["h"] - 1, nothing, a),
    )
    hours = near.select("usaf", F.inline(F.array_compact(stretches))).select("usaf", "year", F.explode("hours").alias("h"), "a", "b")
    at = days_before_year(F.col("year")) * 24 + F.col("h")
    gap = b["at"] - a["at"]
    line = a["t"] + (b["t"] - a["t"]) * (at - a["at"]) / gap
    return hours.select(
        "usaf",
        "year",
        *_hour_parts(F.col("year"), F.col("h")),
        F.when(gap == 0, a["t"]).when(gap > 0, line).alias("temperature"),
        F.coalesce(gap > 0, F.lit(False)).alias("filled"),
        gap.alias("gap_hours"),
    )
