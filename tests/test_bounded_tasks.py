"""Writes and groupings share their rows among as many tasks as the rows need (invented rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import line
from tests.test_loads import request
from wxarchive.operators import joins
from wxarchive.plans import kept_maxima, report
from wxarchive.sources import loads

PATH = "2018/010010-99999-2018"


@pytest.fixture
def repeated(spark, monkeypatch):
    """One file of 48 lines, requested five times, where a task is to hold 20 rows."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    lines = [(PATH, line(day=f"{d:02}", hour=f"{h:02}", temperature=str(h))) for d in (1, 2) for h in range(24)]
    return request(spark, [(1, [2018, 2018], ["010010-99999"]), (2, [2018], ["010010-99999"] * 3)], lines)


def _files(spark, root):
    return spark.read.option("recursiveFileLookup", "true").orc(root).select("_metadata.file_path").distinct().count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_after_ingest_of_many_copies(spark, repeated, tmp_dir):
    maxima, plan = report.ingest_and_report(spark, *repeated, f"{tmp_dir}/archive")
    assert [tuple(r) for r in maxima.collect()] == [(2018, "010010", 23)]
    in_task = plan.dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert in_task <= 120


def test_kept_maxima_append_copies_in_several_tasks(spark, repeated, tmp_dir):
    root, kept = f"{tmp_dir}/archive", f"{tmp_dir}/report"
    kept_maxima.start_report(spark, root, kept)
    kept_maxima.apply_runs(spark, *repeated, root, kept)
    assert [tuple(r) for r in kept_maxima.maximum_changes(spark, kept).collect()] == [(1, 2018, "010010", None, 23)]
    assert loads.read_loads(spark, root).count() == 240
    assert _files(spark, f"{root}/data") > 4
