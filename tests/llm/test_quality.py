"""Quality measures against a plain computation; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxarchive.llm.quality import divergence, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, repeated, len(covered), failed]


def measured(spark, texts, lang="en"):
    frame = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = judge_quality(frame).orderBy("doc_id").collect()
    return [[r[f] for f in FIELDS] for r in rows]


TEXTS = [
    None,
    "",
    " \n\t\n ",
    "a b c d e f g h",
    "a b c d e f g h i a b c d e f g h",
    "a " * 9,
    "a " * 30_000,
    "one two\none two\none two \n\none two\r\n",
    "# * $ % & | < > \U0001f600 \u00a0 x\x0b\x0cy\x1cz",
    " ".join(str(i) for i in range(5000)) + " " + " ".join(str(i) for i in range(100, 120)),
]


def test_measures_match_a_plain_computation(spark):
    assert measured(spark, TEXTS) == [plain_measures(t) for t in TEXTS]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "\n", "|", "é", "\U0001f600"]), max_size=60), min_size=20, max_size=20))
def test_measures_of_random_texts(spark, parts):
    texts = [" ".join(p) for p in parts]
    assert measured(spark, texts) == [plain_measures(t) for t in texts]


@pytest.fixture(scope="module")
def plain_sentences():
    words = "the river of town and road to hill in field a house is that stone for wood it water was light with".split()
    return [" ".join(random.Random(k).choices(words, k=150)) + "." for k in range(40)]


def test_texts_unlike_their_language_are_dropped(spark, plain_sentences):
    odd = ["".join(f"{w.upper()}!!%%## " for w in plain_sentences[7].split())]
    rows = [(i, t, "en") for i, t in enumerate(plain_sentences + odd)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(frame, max_repeated_percent=100).orderBy("doc_id").collect()
    assert [r["kept"] for r in judged] == [True] * len(plain_sentences) + [False]


def test_junk_of_any_symbols_is_dropped(spark, plain_sentences):
    # Made-up junk: brackets, signs and emoji, too few words to be judged by its words.
    odd = [" ".join(random.Random(k).choices(["[]{}()=+~", "@_/\\^`=+[]", "\U0001f600\U0001f680==", "a=(b)+"], k=70)) for k in range(2)]
    rows = [(i, t, "xx") for i, t in enumerate(plain_sentences + odd)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(frame, max_repeated_percent=100).orderBy("doc_id").collect()
    assert [r["kept"] for r in judged] == [True] * len(plain_sentences) + [False] * 2


def test_unknown_languages_clashing_columns_and_empty_tables(spark):
    rows = [(1, "w " * 5, None, 1), (1, "w " * 5, None, 1), (None, None, "xx", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").withColumn("n_words", F.lit(1))
    assert [r["kept"] for r in judge_quality(frame).collect()] == [False] * 3
    assert judge_quality(frame.limit(0)).count() == 0


def test_one_long_junk_text_does_not_condemn_its_language(spark, plain_sentences):
    # Made-up junk with half of all characters, and more of it that a fixed rule rejects.
    rng = random.Random(3)
    junk = " ".join("".join(rng.choices("#%&$ABCDEF0123456789", k=7)) for _ in range(sum(map(len, plain_sentences)) // 8))
    rows = [(i, t, "en") for i, t in enumerate([*plain_sentences, junk, "@@ " * 90_000])]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_repeated_percent=99)
    assert [r["kept"] for r in judged.orderBy("doc_id").collect()] == [True] * len(plain_sentences) + [False] * 2


def test_distances_match_a_plain_computation(spark):
    pairs = [([3, 0, 5], [0.2, 0.3, 0.5]), ([1, 1, 1], [4.0, 4.0, 4.0]), ([7, 0, 0], [0.0, 1.0, 1.0]), ([0, 0, 0], [1.0, 1.0, 1.0])]

    def plain(counts, reference):
        if not sum(counts):
            return None
        p, q = ([x / sum(h) for x in h] for h in (counts, reference))
        entropy = lambda h: -sum(x * math.log2(x) for x in h if x)
        return math.sqrt(max(0, entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2))

    frame = spark.createDataFrame(pairs, "h array<int>, r array<double>")
    found = [r[0] for r in frame.select(divergence(F.col("h"), F.col("r"))).collect()]
    assert found == [pytest.approx(plain(*p), abs=1e-7) for p in pairs]
