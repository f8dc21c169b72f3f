"""Stages of the corpus pipeline on repeated, null and empty rows; all texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxarchive.llm import bpe, jobs, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPY = "the river runs past the old mill and under the stone bridge to the sea"
OTHER = "wood and water are carried over the hill by people who live in small houses"


def documents(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in pairs], SCHEMA)


ODD = [(1, COPY), (1, COPY), (None, OTHER), (None, None), (2, "")]


@pytest.mark.parametrize(
    "pairs, kept",
    [
        ([(1, COPY), (1, COPY), (2, COPY), (None, COPY), (3, OTHER)], [(1, COPY), (3, OTHER)]),
        ([(None, COPY), (None, COPY), (3, OTHER), (3, OTHER)], [(None, COPY), (3, OTHER)]),
        ([(5, COPY), (5, OTHER)], [(5, COPY), (5, OTHER)]),
        ([], []),
    ],
)
def test_one_row_of_each_group_stays(spark, pairs, kept):
    found = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, pairs), "")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr) == sorted(kept, key=repr)


def test_masking_keeps_every_row(spark):
    rows = [*ODD, (3, "mail a@b.cd now")]
    found = corpus_pipeline.mask_personal_data(spark, documents(spark, rows), "").collect()
    expected = [*ODD, (3, "mail [email] now")]
    assert [(r["doc_id"], r["text"]) for r in found] == expected
    assert [r["n_chars"] for r in found] == [None if t is None else len(t) for _, t in expected]
    assert corpus_pipeline.mask_personal_data(spark, documents(spark, []), "").count() == 0


def test_source_mix_takes_equal_rows_of_one_source_alike(spark):
    found = corpus_pipeline.mix_sources(spark, documents(spark, ODD), "").collect()
    assert {(r["doc_id"], r["text"]) for r in found} <= set(ODD)
    assert (1, COPY) in {(r["doc_id"], r["text"]) for r in found}
    assert corpus_pipeline.mix_sources(spark, documents(spark, []), "").count() == 0


def test_toxic_documents_go_and_odd_rows_stay(spark, monkeypatch):
    labelled = [(i, (COPY, "you vile stupid fools, I hate you all")[i % 2]) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int")
    chain = toxicity.train_toxicity(documents(spark, labelled), labels, ["toxic"])
    monkeypatch.setattr(jobs, "toxicity_chain", lambda *_: chain)
    found = corpus_pipeline.drop_toxic(spark, documents(spark, [*ODD[:3], labelled[1], labelled[1]]), "").collect()
    assert [(r["doc_id"], r["text"]) for r in found][:2] == ODD[:2]
    assert labelled[1] not in {(r["doc_id"], r["text"]) for r in found}


def test_encoding_keeps_every_row(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(jobs, "default_vocabulary", lambda: bpe.Vocabulary(tokenizer_path))
    found = corpus_pipeline.encode(spark, documents(spark, ODD), "").collect()
    assert [(r["doc_id"], r["text"]) for r in found] == ODD
    assert corpus_pipeline.encode(spark, documents(spark, []), "").count() == 0


def test_stages_keep_columns_with_any_name(spark, monkeypatch):
    names = ["row", "key", "mix", "toxic", "_row", "_mix", "_copy", "_toxicity", "size", "hash", "fp"]
    docs = documents(spark, [(1, COPY), (2, OTHER)]).select("*", *(F.lit(n).alias(n) for n in names))
    always_clean = F.struct(F.lit(0.0).alias("toxic"))
    monkeypatch.setattr(jobs, "toxicity_chain", lambda *_: None)
    monkeypatch.setattr(toxicity, "toxicity", lambda *_: always_clean)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in found.collect()} == {tuple(names)}
