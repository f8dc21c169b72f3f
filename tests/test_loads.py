"""Loads that take effect as a whole, refreshing an archive and mirroring it (invented rows)."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.fixtures import line
from wxarchive.plans import kept_maxima, refresh
from wxarchive.schema import LINES_SCHEMA, STORED_SCHEMA
from wxarchive.sources import loads


def row(hour, temperature="10", usaf="010010", wban="99999", year=2018):
    return (year, 1, 1, hour, temperature, "40", "10140", "200", "15", "2", "0", "0", usaf, wban)


def observations(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)


def stored(spark, root):
    return Counter(map(tuple, loads.read_loads(spark, root).collect()))


def request(spark, runs, lines):
    schema = "run_id long, started_at timestamp, years array<int>, stations array<string>"
    files = sorted({path for path, _ in lines} | {"2018/010099-99999-2018"})
    return (
        spark.createDataFrame([(i, None, years, stations) for i, years, stations in runs], schema),
        spark.createDataFrame([(f,) for f in files], "file_path string"),
        spark.createDataFrame(lines, LINES_SCHEMA),
    )


def test_loads_add_to_partitions_or_replace_them(spark, tmp_dir):
    assert loads.read_loads(spark, tmp_dir).count() == 0
    loads.store_load(observations(spark, [row(0), row(0), row(1, usaf="")]), tmp_dir, label="first")
    loads.store_load(observations(spark, [row(0), row(2, usaf="b")]), tmp_dir)
    assert stored(spark, tmp_dir) == Counter([row(0)] * 3 + [row(1, usaf=""), row(2, usaf="b")])
    gone = observations(spark, [row(0), row(0, usaf="")]).select("year", "usaf")
    loads.store_load(observations(spark, [row(5, usaf="")]), tmp_dir, replaced=gone)
    assert stored(spark, tmp_dir) == Counter([row(5, usaf=""), row(2, usaf="b")])
    assert loads.has_load(spark, tmp_dir, "first") and not loads.has_load(spark, tmp_dir, "second")
    counts = {tuple(r)[:3] for r in loads.stored_partitions(spark, tmp_dir).collect()}
    assert counts == {(2018, "", 1), (2018, "b", 1)}


def test_a_load_that_fails_before_its_last_step_changes_nothing(spark, tmp_dir, monkeypatch):
    loads.store_load(observations(spark, [row(0)]), tmp_dir)

    def stop(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(type(spark.range(1)), "coalesce", stop)
    with pytest.raises(InterruptedError):
        loads.store_load(observations(spark, [row(7)]), tmp_dir, replaced=observations(spark, [row(0)]))
    monkeypatch.undo()
    assert stored(spark, tmp_dir) == Counter([row(0)])
    loads.store_load(observations(spark, [row(8)]), tmp_dir)
    assert stored(spark, tmp_dir) == Counter([row(0), row(8)])


def test_refresh_replaces_station_hours_and_mirror_follows(spark, tmp_dir):
    root, copy = f"{tmp_dir}/archive", f"{tmp_dir}/copy"
    other = [row(0, "5", wban="00001"), row(3), row(3), row(0, usaf="010014"), row(0, usaf="010014")]
    for place in (root, copy):
        loads.store_load(observations(spark, [row(0, "7"), row(0, "7"), *other]), place)
    path = "2018/010010-99999-2018"
    lines = [(path, line()), (path, line()), (path, line(temperature="11")), (path, "short"), (path, line(hour="09"))]
    inputs = request(spark, [(1, [2018, 2018], ["010010-99999", "010099-99999", "010098-99999"]), (2, [2018], ["010010-99999"])], lines)
    expected = Counter([row(0, "100"), row(0, "11"), row(9, "100"), *other])
    for _ in range(2):
        refresh.refresh_archive(spark, *inputs, root)
        assert stored(spark, root) == expected

    assert [tuple(r) for r in refresh.mirror_archive(spark, root, copy).collect()] == [(2018, "010010", 5, 6)]
    assert stored(spark, copy) == expected
    assert refresh.mirror_archive(spark, root, copy).count() == 0


def test_reading_some_partitions_opens_only_loads_that_hold_them(spark, tmp_dir):
    loads.store_load(observations(spark, [row(0), row(0, usaf="")]), tmp_dir)
    wanted = observations(spark, [row(0), row(0, usaf="c")]).select("year", "usaf")
    loads.store_load(observations(spark, [row(1), row(2)]), tmp_dir, replaced=wanted)
    found = loads.read_loads(spark, tmp_dir, wanted)
    assert Counter(map(tuple, found.collect())) == Counter([row(1), row(2)])
    assert all("/load=00000002-" in f for f in found.inputFiles())
    empty = observations(spark, [row(0, usaf="")]).select("year", "usaf")
    assert [tuple(r) for r in loads.read_loads(spark, tmp_dir, empty).collect()] == [row(0, usaf="")]


def test_digest_is_the_exact_sum_of_the_hashes(spark, tmp_dir):
    rows = observations(spark, [row(h, temperature=str(t)) for h in range(24) for t in range(20)])
    loads.store_load(rows, tmp_dir)
    hashes = rows.select(loads._row_hash(1), loads._row_hash(2)).collect()
    assert min(h[0] for h in hashes) < 0 < max(h[0] for h in hashes)
    [found] = loads.stored_partitions(spark, tmp_dir).select("rows", "sum_a", "sum_b").collect()
    assert tuple(map(int, found)) == (480, sum(h[0] for h in hashes), sum(h[1] for h in hashes))


def test_kept_maxima_follow_each_run_once(spark, tmp_dir, monkeypatch):
    root, report = f"{tmp_dir}/archive", f"{tmp_dir}/report"
    loads.store_load(observations(spark, [row(0, "50"), row(0, "abc", usaf="010014")]), root)
    kept_maxima.start_report(spark, root, report)
    a, b = "2018/010010-99999-2018", "2018/010014-99999-2018"
    lines = [(a, line(temperature="70")), (a, line(temperature="60")), (b, line(temperature="-3")), (b, line(temperature="-9999"))]
    runs = [(1, [2018], ["010014-99999"]), (2, [2018, 2018], ["010010-99999", "010014-99999"]), (3, [2018], ["010010-99999"])]
    expected = {(1, 2018, "010014", None, -3), (2, 2018, "010010", 50, 70)}

    def stop(*_, **__):
        raise InterruptedError

    # Stopped after its rows were appended, the first batch is finished by the next call.
    monkeypatch.setattr(kept_maxima, "run_changes", stop)
    with pytest.raises(InterruptedError):
        kept_maxima.apply_runs(spark, *request(spark, runs[:1], lines), root, report)
    monkeypatch.undo()
    for _ in range(2):
        kept_maxima.apply_runs(spark, *request(spark, runs, lines), root, report)
        assert {tuple(r) for r in kept_maxima.maximum_changes(spark, report).collect()} == expected
    assert {tuple(r) for r in kept_maxima.kept_maxima(spark, report).collect()} == {(2018, "010010", 70), (2018, "010014", -3)}
    # Six requests of two lines each, and what was there before.
    assert sum(stored(spark, root).values()) == 2 + 2 * 6
