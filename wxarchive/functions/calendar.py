"""Gregorian calendar arithmetic on integer columns, for every integer year.

Spark's dates end at year 9999 and refuse February 31; the archive holds both
odd years and impossible dates, so hours and days are counted in plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days before each month in a common year and in a leap year.
MONTH_STARTS = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]
LEAP_MONTH_STARTS = [0, 31, 60, 91, 121, 152, 182, 213, 244, 274, 305, 335]


def is_leap_year(year: Column) -> Column:
    """The Gregorian rule, for every integer year."""
    return (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))


def _month_starts(year: Column) -> Column:
    return F.when(is_leap_year(year), F.lit(LEAP_MONTH_STARTS)).otherwise(F.lit(MONTH_STARTS))


def in_calendar() -> Column:
    """Whether the columns month, day and hour name an hour that the column year has."""
    month, day = F.col("month"), F.col("day")
    last = (
        F.when(month.isin(4, 6, 9, 11), 30)
        .when(month != 2, 31)
        .when(is_leap_year(F.col("year")), 29)
        .otherwise(28)
    )
    return month.between(1, 12) & day.between(1, last) & F.col("hour").between(0, 23)


def hours_in_year(year: Column) -> Column:
    return F.when(is_leap_year(year), 8784).otherwise(8760)


def day_of_year() -> Column:
    """Days from January 1 to the date in the columns year, month and day."""
    return F.get(_month_starts(F.col("year")), F.col("month") - 1) + F.col("day") - 1


def hour_of_year() -> Column:
    """Hours from January 1, hour 0, to the time in the columns year, month, day and hour."""
    return day_of_year() * 24 + F.col("hour")


def days_before_year(year: Column) -> Column:
    """Days from the start of year 1 to the start of a year."""
    past = year.cast("long") - 1
    leaps = F.floor(past / 4) - F.floor(past / 100) + F.floor(past / 400)
    return past * 365 + leaps


def month_of(year: Column, day: Column) -> Column:
    """Month of the day that lies ``day`` days after January 1."""
    return F.size(F.filter(_month_starts(year), lambda start: start <= day))


def date_parts(year: Column, day: Column) -> tuple[Column, Column]:
    """Month and day of month of the day that lies ``day`` days after January 1."""
    month = month_of(year, day)
    return month, (day - F.get(_month_starts(year), month - 1) + 1).cast("int")


def duckdb_in_calendar(year: str = "year", month: str = "month", day: str = "day", hour: str = "hour") -> str:
    """Whether a date and hour exist, in DuckDB SQL."""
    leap = duckdb_leap(year)
    return (
        f"({hour} BETWEEN 0 AND 23 AND {month} BETWEEN 1 AND 12 AND {day} >= 1 AND {day} <= CASE "
        f"WHEN {month} IN (4, 6, 9, 11) THEN 30 WHEN {month} <> 2 THEN 31 WHEN {leap} THEN 29 ELSE 28 END)"
    )


def duckdb_leap(year: str = "year") -> str:
    return f"({year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0))"
