"""Heat waves and lasting shifts in a station's temperatures.

Days and months are condensed before anything is sorted by station, so a sort
is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions.calendar import day_of_year, days_before_year, duckdb_in_calendar, in_calendar
from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.climate import MONTHLY_TEMPERATURE_ANOMALIES_SQL, monthly_temperature_anomalies
from wxarchive.operators.readings import temperature_readings

# Months that a split must leave on each side, and how close two scores are that count as equal.
MIN_MONTHS = 12
EQUAL_SCORE = 1e-9

# DuckDB SQL for the same result, over a DuckDB view observation_archive: unbroken runs of days whose
# highest reading is above the usual one of their calendar month.
WARM_SPELLS_SQL = f"""
WITH days AS (
  SELECT usaf, year, month, day, max(t) AS highest
  FROM (SELECT *, {duckdb_integer("temperature")} AS t FROM observation_archive)
  WHERE t <> -9999 AND {duckdb_in_calendar()} GROUP BY usaf, year, month, day
),
compared AS (SELECT *, avg(highest) OVER (PARTITION BY usaf, month) AS normal FROM days),
warm AS (
  SELECT *, make_date(year + 400, month, day) - DATE '2000-01-01' - row_number() OVER (PARTITION BY usaf ORDER BY year, month, day) AS run
  FROM compared WHERE highest > normal
)
SELECT usaf, min((year, month, day))[1] AS first_year, min((year, month, day))[2] AS first_month, min((year, month, day))[3] AS first_day,
       max((year, month, day))[1] AS last_year, max((year, month, day))[2] AS last_month, max((year, month, day))[3] AS last_day,
       count(*) AS days, max(highest) AS max_temperature, avg(highest - normal) AS mean_excess
FROM warm GROUP BY usaf, run
"""

# DuckDB SQL for the same result: the month before which the mean anomaly changes most.
STATION_BREAKS_SQL = f"""
WITH series AS (
  SELECT usaf, year, month, anomaly, (anomaly - avg(anomaly) OVER s) / stddev_samp(anomaly) OVER s AS z,
         count(*) OVER s AS n, row_number() OVER (PARTITION BY usaf ORDER BY year, month) - 1 AS k
  FROM ({MONTHLY_TEMPERATURE_ANOMALIES_SQL})
  WINDOW s AS (PARTITION BY usaf)
  QUALIFY n >= {2 * MIN_MONTHS} AND max(abs(anomaly)) OVER s > 1e-9
),
split AS (
  SELECT b.usaf, b.year, b.month, b.k, b.n, avg(o.z) FILTER (o.k < b.k) AS z0, avg(o.z) FILTER (o.k >= b.k) AS z1,
         avg(o.anomaly) FILTER (o.k >= b.k) - avg(o.anomaly) FILTER (o.k < b.k) AS shift
  FROM series b JOIN series o USING (usaf)
  WHERE b.k BETWEEN {MIN_MONTHS} AND b.n - {MIN_MONTHS} GROUP BY ALL
),
scored AS (SELECT *, k * z0 * z0 + (n - k) * z1 * z1 AS score FROM split)
SELECT usaf, year AS break_year, month AS break_month, k AS months_before, n - k AS months_after, shift, score
FROM (SELECT *, max(score) OVER (PARTITION BY usaf) AS best FROM scored)
WHERE score >= best * (1 - {EQUAL_SCORE})
QUALIFY row_number() OVER (PARTITION BY usaf ORDER BY k) = 1
"""


def warm_spells(observations: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a usaf was warmer than usual.

    A day counts by its highest reading, and the usual one is the mean of these
    over the same calendar month of all years.  Runs cross months and years; a
    day without a reading, or a date that the year lacks, ends or adds nothing.
    """
    days = (
        temperature_readings(observations)
        .where(in_calendar())
        .groupBy("usaf", "year", "month", "day")
        .agg(F.max("temperature").alias("highest"))
    )
    normal = F.avg("highest").over(Window.partitionBy("usaf", "month"))
    warm = days.withColumn("excess", F.col("highest") - normal).where("excess > 0")
    number = days_before_year(F.col("year")) + day_of_year()
    # Within a run, the number of the day and its place among warm days rise together.
    run = number - F.row_number().over(Window.partitionBy("usaf").orderBy("year", "month", "day"))
    date = F.struct("year", "month", "day")
    runs = warm.withColumn("run", run).groupBy("usaf", "run").agg(
        F.min(date).alias("first"),
        F.max(date).alias("last"),
        F.count("*").alias("days"),
        F.max("highest").alias("max_temperature"),
        F.avg("excess").alias("mean_excess"),
    )
    parts = [F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("first", "last") for part in ("year", "month", "day")]
    return runs.select("usaf", *parts, "days", "max_temperature", "mean_excess")


def station_breaks(observations: DataFrame) -> DataFrame:
    """The month from which on a usaf's temperatures differ most from those before.

    The series of monthly anomalies is standardised, and each split into a part
    before and one after is scored by how far both means are from zero, each
    with the number of its months.  Splits leave 12 months on each side; equal
    scores go to the earliest.  Shorter and constant series have no row.
    """
    anomalies = monthly_temperature_anomalies(observations).select("usaf", "year", "month", "anomaly")
    everything = Window.partitionBy("usaf")
    before = everything.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    # Sums up to each month give the means of both sides at once.
    sums = anomalies.select(
        "*",
        F.count("*").over(everything).alias("n"),
        F.avg("anomaly").over(everything).alias("mean"),
        F.stddev_samp("anomaly").over(everything).alias("spread"),
        F.sum("anomaly").over(everything).alias("total"),
        F.max(F.abs("anomaly")).over(everything).alias("largest"),
        F.count("*").over(before).alias("k"),
        F.sum("anomaly").over(before).alias("earlier"),
    ).where((F.col("largest") > 1e-9) & (F.col("k") >= MIN_MONTHS) & (F.col("n") - F.col("k") >= MIN_MONTHS))
    left, right = F.col("earlier") / F.col("k"), (F.col("total") - F.col("earlier")) / (F.col("n") - F.col("k"))
    standard = lambda mean: (mean - F.col("mean")) / F.col("spread")
    score = F.col("k") * standard(left) * standard(left) + (F.col("n") - F.col("k")) * standard(right) * standard(right)
    scored = sums.select("usaf", "year", "month", "k", "n", (right - left).alias("shift"), score.alias("score"))
    best = scored.withColumn("best", F.max("score").over(everything)).where(F.col("score") >= F.col("best") * (1 - EQUAL_SCORE))
    first = best.groupBy("usaf").agg(F.min_by(F.struct("*"), F.struct("year", "month")).alias("x"))
    return first.select(
        "usaf",
        F.col("x.year").alias("break_year"),
        F.col("x.month").alias("break_month"),
        F.col("x.k").alias("months_before"),
        (F.col("x.n") - F.col("x.k")).alias("months_after"),
        "x.shift",
        "x.score",
    )
