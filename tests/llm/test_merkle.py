"""Merkle proofs against a plain tree; all rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wxarchive.llm import merkle


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf the digests before and after it at each level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            after = nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else ""
            paths[i].append((nodes[at - 1] if at % 2 else "", after))
            own[i] = at // 2
        nodes = [plain_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def proven(spark, rows):
    frame = spark.createDataFrame(rows, "id long, lang string, leaf string, tree int, proof int").repartition(5)
    found = merkle.merkle_proofs(frame, "leaf", tree="lang", order="id")
    assert found.columns == ["id", "lang", "leaf", "tree", "proof"]
    root = merkle.fold(F.col("leaf"), F.col("proof.path"))
    return found.select("*", root.alias("folded"), merkle.siblings(F.col("proof.path")).alias("siblings")).collect()


# One tree needs two tiers of levels, others end in a node without a partner.
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 3, "": 1}, {"en": 2049, "de": 5, "é": 7, None: 1}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, lang, plain_digest(str((lang, i))), None, 1) for lang, n in sizes.items() for i in range(n)]
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([r[2] for r in rows if r[1] == lang]) for lang in langs}
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    expected = {
        (lang, i): (trees[lang][0], root, path + top)
        for lang, top in zip(langs, upper, strict=True)
        for i, path in enumerate(trees[lang][1])
    }
    found = proven(spark, rows)
    assert len(found) == len(rows)
    for r in found:
        subroot, _, path = expected[r["lang"], r["id"]]
        assert (r["proof"]["subroot"], r["proof"]["root"], r["folded"]) == (subroot, root, root)
        assert [tuple(s) for s in r["proof"]["path"]] == path
        assert r["siblings"] == "".join(a + b for a, b in path)


def test_repeated_rows_and_null_ids_are_leaves(spark):
    a, b = plain_digest("a"), plain_digest("b")
    found = proven(spark, [(1, "en", b, None, 1), (None, "en", a, None, 1), (None, "en", a, None, 1)])
    root, paths = plain_tree([a, a, b])
    assert {r["folded"] for r in found} == {r["proof"]["root"] for r in found} == {root}
    assert sorted(r["siblings"] for r in found) == sorted("".join(x + y for x, y in p) for p in paths)


def test_empty_table(spark):
    assert proven(spark, []) == []


def test_fields_cannot_run_into_each_other(spark):
    frame = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "é"), ("-", "é")], "x string, y string")
    found = [r[0] for r in frame.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [plain_digest(t) for t in ("1:a2:bc", "2:ab1:c", "-2:é", "1:-2:é")]
