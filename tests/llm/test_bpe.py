"""Encoding against the tokenizers library; random texts are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxarchive.llm import bpe

ODD = [
    None, "", " \n", "aaaa aaaaaaa", "It's we'LL they'd 'sss", "x1234 5,6...7!!", "ΑΣ ΑΣΑ ΟΔΟΣ", "İstanbul STRASSE ß", "é é É",
    "<|startoftext|>Hi<|endoftext|>there<|endoftext|>", "<|STARTOFTEXT|> <|start", "a\x1cb\x1f c\x85d e f​g﻿", "日本語テキスト 한국어",
    "\U0001f600\U0001f468‍\U0001f469", "x" * 5000, "\x00\x01\x7f", "ab" * 700 + "!" * 900,
]


@pytest.fixture(scope="module")
def both(tokenizer_path):
    return bpe.Vocabulary(tokenizer_path), Tokenizer.from_file(tokenizer_path)


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_columns_match_the_library(spark, both):
    vocabulary, tokenizer = both
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    coded = frame.withColumn("ids", bpe.encode_texts(F.col("text"), vocabulary)).withColumn("back", bpe.decode_ids(F.col("ids"), vocabulary))
    found = [(r["ids"], r["back"]) for r in coded.orderBy("doc_id").collect()]
    assert found == [expected(tokenizer, t) for t in ODD]
    assert frame.limit(0).select(bpe.encode_texts(F.col("text"), vocabulary)).count() == 0


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from("abcdeins ths.'"), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]))), min_size=1, max_size=4))
def test_random_texts_match_the_library(both, texts):
    vocabulary, tokenizer = both
    found = [ids.tolist() for ids in vocabulary.encode(texts)]
    assert found == [expected(tokenizer, t)[0] for t in texts]


def test_batches_keep_every_text(monkeypatch, both):
    import pandas as pd

    monkeypatch.setattr(bpe, "BATCH_CHARACTERS", 10)
    texts = ["one two three", None, "", "four", "five six seven eight", "nine"]
    assert [t for batch in bpe._batches(pd.Series(texts, dtype=object)) for t in batch] == texts
    assert np.concatenate(both[0].encode([None, ""])).size == 0


def test_very_long_words_match_the_library(both):
    vocabulary, tokenizer = both
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=n)) for n in (498, 499, 501, 3_000)] + ["a" * 2_001, "ab" * 1_000, "é" * 700]
    text = " ".join(words)
    assert vocabulary.encode([text])[0].tolist() == expected(tokenizer, text)[0]
    start = time.perf_counter()
    long = "".join(rng.choices("etaoinshrdlu", k=1_000_000))
    ids = vocabulary.encode([long])[0]
    assert time.perf_counter() - start < 60
    assert "".join(vocabulary.decode(ids.tolist()).split()).replace("</w>", "") == long
