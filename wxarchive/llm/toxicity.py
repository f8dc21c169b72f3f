"""Toxicity by a chain of classifiers learned from labelled documents.

The categories are predicted one after the other.  Each has a linear model
over the words of a text and over the probabilities of the categories before
it.  Later models are trained with out-of-fold probabilities, so they learn
from predictions as uncertain as those they will meet.

A word counts as itself and as its first letters, which finds inflected and
compounded forms.  Of these marks only the ones that tell most about a
category are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents to learn from, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 20_000
# Marks kept for each category.
MARKS = 400
FOLDS = 3
# Words whose marks a task remembers, and documents whose marks it counts at once; both bound its memory.
REMEMBERED_WORDS = 50_000
COUNTED_DOCUMENTS = 500

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6)


class Model(NamedTuple):
    """Weights of one category: of the marks, of the categories before it, and a constant."""

    category: str
    weights: np.ndarray


class ToxicityChain(NamedTuple):
    marks: dict[str, int]
    models: list[Model]


def _marks_of(word: str) -> list[str]:
    return [f"={word}", *(f"^{word[:n]}" for n in PREFIXES if len(word) >= n)]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _count_marks(sample: DataFrame, categories: list[str]) -> DataFrame:
    """In how many labelled documents each mark occurs, in all and per category."""
    columns = ["mark", "n", *(f"n{i}" for i in range(len(categories)))]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f.iloc[at : at + COUNTED_DOCUMENTS] for f in frames for at in range(0, len(f), COUNTED_DOCUMENTS)):
            everywhere, inside = Counter(), [Counter() for _ in categories]
            for text, *labels in frame[["text", *categories]].itertuples(index=False, name=None):
                marks = {m for w in _words(text) for m in _marks_of(w)}
                everywhere.update(marks)
                for counter, label in zip(inside, labels, strict=True):
                    if label:
                        counter.update(marks)
            rows = ((m, n, *(c[m] for c in inside)) for m, n in everywhere.items())
            yield pd.DataFrame(rows, columns=columns)

    counted = sample.mapInPandas(count, ", ".join(["mark string", *(f"{c} long" for c in columns[1:])]))
    return counted.groupBy("mark").agg(*(F.sum(c).alias(c) for c in columns[1:])).where("n > 1")


def _telling_marks(counts: DataFrame, totals: list[int], documents: int, keep: int) -> dict[str, int]:
    """The ``keep`` marks of each category whose count is farthest above or below the expected one."""
    best = []
    for i, total in enumerate(totals):
        expected = F.col("n") * total / documents
        surprise = F.abs(F.col(f"n{i}") - expected) / F.sqrt(expected + 1)
        best.append(counts.orderBy(surprise.desc(), "mark").limit(keep).select("mark"))
    # As one query, so that the counts are made once.
    chosen = {r["mark"] for r in reduce(DataFrame.union, best).collect()}
    return {mark: i for i, mark in enumerate(sorted(chosen))}


def _present_marks(text: str | None, marks: dict[str, int], seen: dict[str, tuple[int, ...]]) -> list[int]:
    """Which marks a text holds; ``seen`` remembers the marks of words between texts."""
    if len(seen) > REMEMBERED_WORDS:
        seen.clear()
    present: set[int] = set()
    for word in _words(text):
        hits = seen.get(word)
        if hits is None:
            hits = seen[word] = tuple(marks[m] for m in _marks_of(word) if m in marks)
        if hits:
            present.update(hits)
    return sorted(present)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights.astype(x.dtype), -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, used: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Logistic regression on the rows ``used``, by Newton steps; the constant in the last column is not held back.

    Rows are taken in blocks, so only ``x`` itself grows with the sample.
    """
    weights = np.zeros(x.shape[1])
    held = np.full(x.shape[1], decay)
    held[-1] = 1e-6
    rows = np.flatnonzero(used)
    for _ in range(12):
        slope, curve = -held * weights, np.diag(held + 1e-9)
        for at in range(0, len(rows), 2_000):
            some = x[rows[at : at + 2_000]].astype(float)
            p = _probability(some, weights)
            slope += some.T @ (y[rows[at : at + 2_000]] - p)
            curve += (some * (p * (1 - p))[:, None]).T @ some
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray, categories: list[str]) -> list[Model]:
    """``x`` has a column for each mark, an empty one for each category but the last, and the constant."""
    n_marks = x.shape[1] - len(categories)
    models = []
    for i, category in enumerate(categories):
        columns = [*range(n_marks + i), x.shape[1] - 1]
        seen = x if i == len(categories) - 1 else x[:, columns]
        y = labels[:, i]
        models.append(Model(category, _fit(seen, y, np.ones(len(y), bool))))
        if i < len(categories) - 1:
            unseen = np.full(len(y), y.mean())
            for k in range(FOLDS):
                out = fold == k
                if out.any() and not out.all():
                    unseen[out] = _probability(seen[out], _fit(seen, y, ~out))
            x[:, n_marks + i] = unseen
    return models


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    doc_id: str = "doc_id",
    text: str = "text",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    marks: int = MARKS,
) -> ToxicityChain:
    """Learn a chain over the 0/1 columns ``categories`` of ``labels``, in that order.

    At most ``max_documents`` labelled documents are used, the same ones in
    every run.  Rows with a null label or id are left out; a null text counts
    as empty.  Of documents with the same id, the first text in code-point order
    is used.  Without any labelled document every probability is one half.
    """
    rated = labels.select(doc_id, *categories).dropna().dropDuplicates([doc_id])
    chosen = rated.orderBy(F.xxhash64(doc_id), doc_id).limit(max_documents)
    sample = (
        docs.select(doc_id, F.col(text).alias("text"))
        .join(F.broadcast(chosen), doc_id)
        .groupBy(doc_id, *categories)
        .agg(F.min("text").alias("text"))
        .select("text", *categories, F.pmod(F.xxhash64(doc_id, F.lit("fold")), F.lit(FOLDS)).alias("fold"))
        .checkpoint()
    )
    sums = sample.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    if not sums[0]:
        return ToxicityChain({}, [Model(c, np.zeros(i + 1)) for i, c in enumerate(categories)])
    index = _telling_marks(_count_marks(sample, categories), [int(s) for s in sums[1:]], sums[0], marks)

    @F.pandas_udf("array<int>")
    def present_marks(texts: pd.Series) -> pd.Series:
        seen: dict[str, tuple[int, ...]] = {}
        return pd.Series([_present_marks(t, index, seen) for t in texts], dtype=object)

    # Bounded: ``max_documents`` rows of a few small numbers.
    rows = sample.select("fold", *categories, present_marks("text").alias("present")).toPandas()
    rows = rows.iloc[np.lexsort([rows["present"].map(str), *(rows[c] for c in categories), rows["fold"]])]
    x = np.zeros((len(rows), len(index) + len(categories)), np.float32)
    x[:, -1] = 1
    for i, marks_here in enumerate(rows["present"]):
        x[i, marks_here] = 1
    fitted = _fit_chain(x, rows[categories].to_numpy(float), rows["fold"].to_numpy(), categories)
    return ToxicityChain(index, fitted)


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """Probability of each category for each whole text, as a struct named after the categories.

    A null text is judged as an empty one.
    """
    schema = ", ".join(f"`{m.category}` double" for m in chain.models)

    @F.pandas_udf(schema)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: dict[str, tuple[int, ...]] = {}
        n = len(chain.marks)
        for texts in batches:
            present = [_present_marks(t, chain.marks, seen) for t in texts]
            found: dict[str, np.ndarray] = {}
            for model in chain.models:
                earlier = sum(
                    (w * p for w, p in zip(model.weights[n:-1], found.values(), strict=True)), np.zeros(len(texts))
                )
                total = np.array([model.weights[marks].sum() for marks in present]) + earlier + model.weights[-1]
                found[model.category] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pd.DataFrame(found)

    return judge(text)
