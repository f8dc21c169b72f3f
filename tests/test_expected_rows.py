"""Results written out by hand for a few made-up observations."""

from __future__ import annotations

import pytest

from tests.conftest import rows
from wxarchive.operators import aggregates, climate, duplicates, ranking, station_years
from wxarchive.schema import STORED_SCHEMA


def _observation(year, month, day, hour, temperature, usaf="A"):
    return (year, month, day, hour, temperature, "1", "1", "1", "1", "1", "1", "1", usaf, "99999")


@pytest.fixture(scope="module")
def observations(spark):
    stored = [
        _observation(2020, 2, 29, 0, "100"),
        _observation(2020, 2, 29, 0, "100"),
        _observation(2020, 3, 1, 5, "+100"),
        _observation(2020, 3, 1, 6, "90"),
        _observation(2020, 3, 1, 7, "-9999"),
        _observation(2021, 2, 29, 0, "7"),
        _observation(2021, 4, 1, 0, "abc", "B"),
    ]
    names = ["year", "month", "day", "hour", "temperature", "dew", "seaLevel", "windDirection"]
    names += ["windSpeed", "skyCoverage", "oneHrPrep", "sixHrPrep", "usaf", "wban"]
    frame = spark.createDataFrame(stored, ", ".join(f"{n} {'int' if i < 4 else 'string'}" for i, n in enumerate(names)))
    assert set(frame.columns) == set(STORED_SCHEMA.names)
    return frame


def test_ties_share_a_rank_and_leave_gaps(observations):
    ranked = ranking.temperature_rank(observations).where("year = 2020").select("temperature", "rank")
    assert rows(ranked) == [(100, 1), (100, 1), (100, 1), (90, 4)]


def test_counts_and_repeats(observations):
    assert rows(aggregates.year_row_count(observations)) == [(2020, 5), (2021, 2)]
    assert rows(aggregates.partition_row_counts(observations)) == [(2020, "A", 5), (2021, "A", 1), (2021, "B", 1)]
    assert rows(aggregates.monthly_row_counts(observations)) == [(2020, 2, 2), (2020, 3, 3), (2021, 2, 1), (2021, 4, 1)]
    assert rows(duplicates.repeated_observations(observations)) == [("A", "99999", 2020, 2, 29, 0, 2, 1)]


def test_strict_maxima_refuse_a_whole_year(observations):
    maxima, failed = aggregates.strict_yearly_max_temperature(observations)
    assert rows(maxima) == [(2020, "A", 100)]
    assert rows(failed) == [(2021, 1)]


def test_coverage_counts_hours_that_the_year_has(observations):
    assert rows(station_years.station_year_coverage(observations)) == [
        (2020, "A", 4, 3, 8784, 4 / 8784),
        (2021, "A", 0, 0, 8760, 0.0),
        (2021, "B", 1, 0, 8760, 1 / 8760),
    ]


def test_extremes_list_every_time_once(observations):
    assert rows(station_years.yearly_extremes_with_time(observations)) == [
        (2020, "A", "highest", 100, 2, 29, 0),
        (2020, "A", "highest", 100, 3, 1, 5),
        (2020, "A", "lowest", 90, 3, 1, 6),
        (2021, "A", "highest", 7, 2, 29, 0),
        (2021, "A", "lowest", 7, 2, 29, 0),
    ]


def test_daily_summary_counts_equal_rows_once(observations):
    assert rows(climate.daily_station_summary(observations)) == [
        ("A", 2020, 2, 29, 1, 100, 100, 100.0, 1.0, 1, 1),
        ("A", 2020, 3, 1, 3, 90, 100, 95.0, 1.0, 1, 3),
        ("A", 2021, 2, 29, 1, 7, 7, 7.0, 1.0, 1, 1),
        ("B", 2021, 4, 1, 1, None, None, None, 1.0, 1, 1),
    ]


def test_anomalies_compare_a_month_with_all_years(observations):
    assert rows(climate.monthly_temperature_anomalies(observations)) == [
        ("A", 2020, 2, 1, 100.0, 53.5, 2, 46.5),
        ("A", 2020, 3, 2, 95.0, 95.0, 1, 0.0),
        ("A", 2021, 2, 1, 7.0, 53.5, 2, -46.5),
    ]
