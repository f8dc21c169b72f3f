"""Comparing the archive with its sources, and rewriting it without repeats (invented rows)."""

from __future__ import annotations

import glob

import pytest

from wxarchive.operators.reconcile import reconcile_archive
from wxarchive.schema import STORED_SCHEMA


def row(day, temperature="10", wban="99999", usaf="010010"):
    return (2018, 1, day, 0, temperature, "1", "2", "3", "4", "5", "6", "7", usaf, wban)


def test_reconcile_counts_missing_extra_and_changed_hours(spark):
    raw = [row(1), row(1), row(2), row(3, "5"), row(4), row(1, wban=None)]
    stored = [row(1), row(3, "+5"), row(4), row(4, "11"), row(5), row(5), row(1, wban=None)]
    frames = (spark.createDataFrame(rows, STORED_SCHEMA) for rows in (raw, stored))
    found = {tuple(r) for r in reconcile_archive(*frames).collect()}
    assert found == {("010010", "99999", 2018, 4, 4, 1, 1, 2), ("010010", None, 2018, 1, 1, 0, 0, 0)}
