"""Laws that hold between queries, checked on the smallest tables."""

from __future__ import annotations

from collections import Counter

from wxarchive.operators import aggregates, ranking
from wxarchive.plans import report, sql_views
from wxarchive.sources import tables


def test_hottest_rows_carry_the_yearly_maxima(spark, small_tables):
    observations = tables.observation_archive(spark, small_tables)
    maxima = {(r["year"], r["usaf"]): r["max_temperature"]
              for r in aggregates.yearly_max_temperature(observations).collect()}
    hottest = ranking.hottest_observations(observations).collect()
    assert {(r["year"], r["usaf"]) for r in hottest} == set(maxima)
    assert all(int(r["temperature"]) == maxima[(r["year"], r["usaf"])] for r in hottest)
    assert all(r["rank"] == 1 for r in hottest)


def test_rank_one_rows_are_the_hottest_rows(spark, small_tables):
    observations = tables.observation_archive(spark, small_tables)
    ranked = ranking.temperature_rank(observations).where("rank = 1")
    hottest = ranking.hottest_observations(observations)
    key = ["year", "month", "day", "hour", "usaf", "wban"]
    assert Counter(tuple(r) for r in ranked.select(*key).collect()) == Counter(
        tuple(r) for r in hottest.select(*key).collect()
    )


def test_range_is_the_union_of_its_years(spark, small_tables):
    observations = tables.observation_archive(spark, small_tables)
    whole = Counter(map(tuple, report.yearly_max_in_range(observations, "2016", "2020").collect()))
    parts = Counter()
    for year in range(2016, 2021):
        parts.update(map(tuple, report.yearly_max_in_range(observations, year, year).collect()))
    assert whole == parts


def test_year_parameter_in_sql(spark, small_tables):
    observations = tables.observation_archive(spark, small_tables)
    got = sql_views.year_max_over_views(spark, observations, 2018)
    want = report.yearly_max_in_range(observations, "2018", "2018")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert spark.table("observations").count() == observations.count()
