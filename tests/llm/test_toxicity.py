"""Held-out accuracy of the toxicity chain on made-up texts with made-up insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wxarchive.llm import toxicity as toxicity_module
from wxarchive.llm.toxicity import toxicity, train_toxicity

CATEGORIES = ["rude", "toxic"]


def labelled_texts(n):
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in "ka lo mi re su ta ve".split() for b in "n r st lm".split()]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        rude, toxic = rng.random() < 0.4, rng.random() < 0.3
        if rude or toxic:
            words[3] = rng.choice(["grumph", "blorg"]) + rng.choice(["", "en", "ish"])
        if toxic:
            words[9] = "zzark" + rng.choice(["", "o", "ling"])
        rows.append((i, " ".join(words), int(rude or toxic), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    frame = spark.createDataFrame(labelled_texts(900), "doc_id long, text string, rude int, toxic int")
    known, unseen = frame.where("doc_id < 600"), frame.where("doc_id >= 600")
    chain = train_toxicity(known.select("doc_id", "text"), known.drop("text"), CATEGORIES, marks=60)
    judged = unseen.select("rude", "toxic", toxicity(F.col("text"), chain).alias("p")).collect()
    for category in CATEGORIES:
        right = [(r["p"][category] >= 0.5) == bool(r[category]) for r in judged]
        assert sum(right) / len(right) > 0.97, category
    again = train_toxicity(known.select("doc_id", "text").repartition(7), known.drop("text"), CATEGORIES, marks=60)
    assert again.marks == chain.marks


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 1), (2, "", 0), (2, "", 0), (3, "a " * 50_000, None), (None, "b", 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        judged = docs.withColumn("toxic", toxicity(F.col("text"), train_toxicity(docs, some, ["toxic"]))).collect()
        assert len(judged) == 5 and all(0 <= r["toxic"]["toxic"] <= 1 for r in judged)
    assert docs.limit(0).select(toxicity(F.col("text"), train_toxicity(docs, labels, ["toxic"]))).count() == 0


def test_repeated_documents_do_not_enlarge_the_sample(spark, monkeypatch):
    sizes = []
    fit = toxicity_module._fit_chain
    monkeypatch.setattr(toxicity_module, "_fit_chain", lambda x, *rest: sizes.append(len(x)) or fit(x, *rest))
    frame = spark.createDataFrame(labelled_texts(30), "doc_id long, text string, rude int, toxic int")
    copies = frame.select("doc_id", "text").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("n")
    train_toxicity(copies, frame.drop("text"), CATEGORIES, max_documents=10)
    assert sizes == [10]
