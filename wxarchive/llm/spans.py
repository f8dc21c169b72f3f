"""Spans found in texts: a kind with its start and end in code points (end exclusive)."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_spans(text: Column, finder: Callable[[list[str]], Iterable[list[Span]]], kinds: tuple[str, ...]) -> Column:
    """What ``finder`` returns for each text, by start, then in the order of ``kinds``; null texts are empty."""
    rank = {kind: i for i, kind in enumerate(kinds)}

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = finder([t or "" for t in texts])
        ordered = (sorted(spans, key=lambda s: (s[1], rank[s[0]])) for spans in found)
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in ordered], dtype=object)

    return find(text)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """The spans as ``kind:start:end``, joined by commas; of the given kinds only, if any are given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
