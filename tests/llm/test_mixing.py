"""Source mixing against a plain computation of the targets; all documents are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wxarchive.llm.mixing import mix_sources, word_count


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, copies=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_sources = share * sum(sizes.values()), {}, set(names)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= copies * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            target[s] = copies * sizes[s]
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def mixed(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(4)
    result = mix_sources(frame, word_count(F.col("text")))
    assert result.columns == ["doc_id", "source", "text", "size", "mix"]
    return {r["doc_id"]: (r["source"], *r["mix"]) for r in result.collect()}


@pytest.mark.parametrize("seed", range(3))
def test_every_source_comes_near_its_target(spark, seed):
    rng = random.Random(seed)
    rows, doc = [], 0
    for source, n in [("hot", 900), ("b", 200), ("a", 300), ("é", 80), (None, 150), ("tiny", 3)]:
        for _ in range(n):
            words = 4000 if rng.random() < 0.01 else rng.randrange(0, 60)
            rows.append((doc := doc + 1, source, "w " * words, None))
    found = mixed(spark, rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + text.count("w")
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for doc_id, _, text, _ in rows:
        source, size, source_size, target, copies = found[doc_id]
        assert (size, source_size) == (text.count("w"), sizes[source]) and 0 <= copies <= 2
        assert target == pytest.approx(targets[source])
        taken[source] += size * copies
    for source, words in taken.items():
        longest_usual = 5 * sizes[source] / sum(r[1] == source for r in rows)
        assert abs(words - targets[source]) <= longest_usual, source
    assert mixed(spark, rows[::-1]) == found


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "a", "", 1), (3, "a", "x y", 1), (None, "a", "x y z", 1)]
    found = mixed(spark, rows)
    assert [found[i][1] for i in (1, 2, 3, None)] == [0, 0, 2, 2]
    assert found[1][4] == found[2][4] == 0
    assert mixed(spark, [(1, "a", None, 1)])[1][4] == 0
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty, word_count(F.col("text"))).count() == 0
