"""Cold, usual and hot temperatures of a calendar month, for any range of years.

The archive is read once to store a small sketch for each station, year and
month.  Sketches merge, so every request is answered from them alone.  A sketch
keeps up to ``SKETCH_SIZE`` readings as they are and errs by less than half a
hundredth of the readings beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.operators.readings import reading_value
from wxarchive.operators.requests import validate_year_queries
from wxarchive.schema import STORED_COLUMNS

SKETCH_SIZE = 1_000
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def store_summaries(observations: DataFrame, path: str) -> None:
    """Write one row (usaf, year, month, readings, sketch) for each month with a reading to a new table.

    Rows equal in all stored columns count once.
    """
    reading = reading_value("temperature")
    months = observations.select(*STORED_COLUMNS).where(reading.isNotNull()).distinct().groupBy("usaf", "year", "month")
    sketch = F.kll_sketch_agg_bigint(reading.cast("long"), SKETCH_SIZE)
    months.agg(F.count("*").alias("readings"), sketch.alias("sketch")).write.parquet(path)


def temperature_quantiles(spark: SparkSession, queries: DataFrame, path: str) -> DataFrame:
    """Quantiles of the readings per valid request, usaf and calendar month, from stored summaries.

    Columns: query_id, usaf, month, readings and the quantiles of ``SHARES``,
    each of them a temperature that was read.  A month's readings of all years
    in the range are taken together.  Requests for the same years are answered
    once.
    """
    summaries = spark.read.parquet(path)
    valid = validate_year_queries(queries).where("status = 'ok'").select("query_id", "first_year", "last_year")
    # The archive has few different years, however many rows.
    years = sorted(r["year"] for r in summaries.select("year").distinct().where("year IS NOT NULL").collect())
    asked = F.filter(F.lit(years).cast("array<int>"), lambda year: year.between(F.col("first_year"), F.col("last_year")))
    ranges = valid.select("first_year", "last_year").distinct().select("*", F.explode(asked).alias("year"))
    merged = ranges.join(summaries, "year").groupBy("first_year", "last_year", "usaf", "month").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    found = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(SHARES.values())))
    answers = merged.select("first_year", "last_year", "usaf", "month", "readings", found.alias("found"))
    quantiles = [F.col("found")[i].cast("int").alias(name) for i, name in enumerate(SHARES)]
    return valid.join(answers, ["first_year", "last_year"]).select("query_id", "usaf", "month", "readings", *quantiles)
