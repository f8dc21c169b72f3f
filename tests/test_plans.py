"""Physical plan checks: pruning, pushdown, one exchange, no Python in the hot path."""

from __future__ import annotations

import pytest

from wxarchive.operators import aggregates, ranking
from wxarchive.plans import jobs
from wxarchive.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_yearly_max_reads_three_columns_and_shuffles_once(spark, small_tables):
    df = jobs.yearly_max_temperature(spark, small_tables)
    text = _formatted(df)
    assert "ReadSchema: struct<year:int,temperature:string,usaf:string>" in text
    assert _plan(df).count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in text and "partial_max" in text


def test_preview_is_a_top_k(spark, small_tables):
    assert "TakeOrderedAndProject" in _plan(jobs.result_preview(spark, small_tables))


def test_rank_does_not_shuffle_raw_readings_by_station(spark, small_tables):
    df = ranking.temperature_rank(tables.observation_archive(spark, small_tables))
    text = _plan(df)
    # The window ran over per-temperature counts, materialized and counted
    # first; the readings meet them in a broadcast join, not a window.
    assert "Window" not in text
    assert "BroadcastHashJoin" in text
    assert "Exchange" not in text.split("BroadcastExchange")[0]


def test_large_small_side_is_shuffled_not_broadcast(spark):
    from wxarchive.operators.joins import sized_small_side

    big = spark.range(10).withColumnRenamed("id", "k")
    side = sized_small_side(spark.range(5).withColumnRenamed("id", "k"), max_rows=3)
    assert "BroadcastHashJoin" not in _plan(big.join(side, "k"))
    small = sized_small_side(spark.range(5).withColumnRenamed("id", "k"), max_rows=10)
    assert "BroadcastHashJoin" in _plan(big.join(small, "k"))


@pytest.mark.parametrize(
    "job",
    [
        jobs.yearly_max_temperature,
        jobs.strict_yearly_max_temperature,
        jobs.temperature_rank,
        jobs.hottest_observations,
        jobs.valid_observations,
        jobs.rejected_lines,
        jobs.file_quality_report,
        jobs.source_audit,
        jobs.repeated_observations,
        jobs.scan_station_files,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small_tables, job):
    text = _plan(job(spark, small_tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_decode_runs_in_one_codegen_stage(spark, small_tables):
    text = _formatted(jobs.valid_observations(spark, small_tables))
    assert "Exchange" not in text
    assert "WholeStageCodegen" in text or "[codegen id : 1]" in text


def test_strict_maxima_aggregate_before_window(spark, small_tables):
    maxima, _ = aggregates.strict_yearly_max_temperature(tables.observation_archive(spark, small_tables))
    text = _plan(maxima)
    # The window runs over the kept aggregate, and the archive is not scanned again for it.
    assert "Window" in text and "Scan ExistingRDD[year" in text and "unreadable" in text
    assert "FileScan" not in text


def test_hottest_rows_are_limited_before_the_shuffle(spark, small_tables):
    text = _plan(jobs.hottest_observations(spark, small_tables))
    before_shuffle = text[text.index("Exchange hashpartitioning") :]
    assert "WindowGroupLimit" in before_shuffle and text.count("Exchange") == 1


def test_repeated_hours_need_one_shuffle(spark, small_tables):
    assert _plan(jobs.repeated_observations(spark, small_tables)).count("Exchange") == 1
