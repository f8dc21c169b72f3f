"""Fingerprints, BK-trees and groups against brute force; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from wxarchive.llm import simhash
from wxarchive.llm.components import connected_components


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, radius):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    groups = {}
    for i, doc in enumerate(ids):
        groups.setdefault(find(i), []).append(doc)
    return [min((d for d in groups[find(i)] if d is not None), default=None) for i in range(len(ids))]


def varied_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d", "É é\u00a0x \x1c y", "A\x0bB\tc d e"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_match_brute_force(spark):
    texts = varied_texts()
    ids = [3 * i + 7 for i in range(len(texts))]
    ids[4] = None
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    found = {(r[0], r[1] % 2**64, r[2]) for r in simhash.near_duplicate_groups(frame).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert found == set(zip(ids, prints, smallest_reachable(ids, prints, 4), strict=True))
    assert len({c for _, _, c in found}) < len(texts) - 20


@pytest.mark.parametrize("tile", [20_000, 12])
def test_links_connect_all_close_fingerprints(spark, tile):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(30)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    roots = dict(connected_components(simhash.link_fingerprints(frame, 4, tile)).collect())
    expected = smallest_reachable(signed, [p % 2**64 for p in signed], 4)
    assert [roots.get(p, p) for p in signed] == expected


def test_trees_find_every_pair_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 10).astype(np.uint64)
    values = (centres[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (10, 40)).astype(np.uint64))).ravel()
    shard = np.repeat(np.arange(2), 200)
    found = {(int(i), int(j)) for a, b in simhash.BKTrees(values, shard).within(3) for i, j in zip(a, b)}
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    assert found == {(i, j) for i, j in np.argwhere(close & (shard[:, None] == shard[None])).tolist()}


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)]
    odd = [(5, 5), (None, 3), (3, None), (1, 2), (2, 1), (1, 2)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    roots = dict(connected_components(links).collect())
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1200)]} | {1: 1, 2: 1}


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "x y"), (1, "x y"), (2, "x y")], "doc_id long, text string")
    assert sorted(r["component_id"] for r in simhash.near_duplicate_groups(frame).collect()) == [1, 1, 1]
    assert simhash.near_duplicate_groups(frame.limit(0)).count() == 0
