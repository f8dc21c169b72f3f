"""Shards of equal size; all records are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wxarchive.llm.sharding import shard_by_size


def dealt(spark, rows, shards, **options):
    frame = spark.createDataFrame(rows, "id long, size long, text string, slot string").repartition(4)
    found = shard_by_size(frame, F.col("size"), F.col("text"), shards, **options)
    assert found.columns == ["id", "size", "text", "shard", "slot"]
    return [tuple(r) for r in found.collect()]


def check_places(rows, found, shards):
    assert sorted(r[:3] for r in found) == sorted(r[:3] for r in rows)
    sizes, slots = dict.fromkeys(range(shards), 0), defaultdict(list)
    for _, size, _, shard, slot in found:
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


@pytest.mark.parametrize("per_range", [1_000_000, 50])
def test_shards_are_equal_though_one_text_is_common_and_some_are_long(spark, per_range):
    rng = random.Random(1)
    texts = ["common"] * 1_500 + [f"text {rng.randrange(900)}" for _ in range(3_000)]
    length = {t: 5_000 if rng.random() < 0.01 else rng.randrange(16, 600) for t in sorted(set(texts))}
    rows = [(i, length[t], t, None) for i, t in enumerate(texts)]
    found = dealt(spark, rows, 7, records_per_range=per_range)
    sizes, share = check_places(rows, found, 7), sum(r[1] for r in rows) / 7
    assert all(abs(s - share) <= 5_000 for s in sizes.values())
    homes = defaultdict(set)
    for _, _, text, shard, _ in found:
        homes[text].add(shard)
    # Equal texts part only where a shard ends or a range is too full.
    assert sum(len(h) > 1 for t, h in homes.items() if t != "common") <= 6 + 20 * (per_range == 50)


def test_odd_rows(spark):
    rows = [(1, 5, "a", None), (1, 5, "a", "x"), (2, 0, None, None), (3, 10**12, "long", None)]
    check_places(rows, dealt(spark, rows, 3), 3)
    assert dealt(spark, [], 3) == []
    # Sizes of 0 and null: every record still gets a place.
    assert sorted(r[4] for r in dealt(spark, [(1, None, "a", None), (2, 0, "b", None)], 1)) == [0, 1]
