"""Job entry points of the text operators: each takes a session and the folder
holding the input tables (``<folder>/<name>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import workspace
from wxarchive.llm import (
    ann,
    bpe,
    centroids,
    crf,
    merkle,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from wxarchive.llm.spans import count_kind, spans_text
from wxarchive.sources.tables import read_table

SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Addresses of advertising, gambling and pill shops, and what to allow among them.
PATTERN_RULES = (
    ("||cheap-pills.", "block"),
    ("||free-bets.", "block"),
    ("||casino.", "block"),
    ("||ads.*/banner^", "block"),
    ("*/click^*affiliate=", "block"),
    ("||free-bets.*/responsible-gambling^", "allow"),
)

TOXIC_FROM = 0.5


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's address, with the site rule or pattern that decides."""
    rules = [url_filter.site_rule(*r) for r in SITE_RULES] + [url_filter.pattern_rule(*r) for r in PATTERN_RULES]
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "url_verdict.*").select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives with a capture index, and read every capture back through it."""
    root = workspace.fresh_dir(spark, "web-archive")
    pages = read_table(spark, folder, "pages")
    warc.write_archive(pages, root)
    keys = pages.select(warc.url_key(F.col("url")).alias("key")).distinct()
    return warc.read_captures(keys, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_chain(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityChain:
    """Classifiers of low quality and then of toxicity, trained on the table ``labels``."""
    labels = read_table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.train_toxicity(docs, labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and the toxicity verdict of every document."""
    docs = read_table(spark, folder, "documents")
    chain = toxicity_chain(spark, folder, docs)
    judged = docs.select("doc_id", toxicity.toxicity(F.col("text"), chain).alias("p"))
    return judged.select(
        "doc_id",
        (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"),
        F.col("p.toxic").alias("toxic_probability"),
        F.col("p.low_quality").alias("low_quality_probability"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and encoded keys in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.scan_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(spans_text(F.col("found"), secret_scan.BASE_KINDS), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def personal_data_tagger() -> crf.Chain:
    """The tagger trained from the library's own labelled lines."""
    return pii.train_tagger(pii.LABELLED_LINES.strip().splitlines())


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, numbers and dates that point to a person, in every document."""
    tagger = personal_data_tagger()
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), tagger).alias("found"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(spans_text(F.col("found"), pii.BASE_KINDS), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def default_vocabulary() -> bpe.Vocabulary:
    """The lower-case word vocabulary of the folder named in TOKENIZER_DIR."""
    return bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _digests(ids: Column, vocabulary: bpe.Vocabulary) -> Column:
    """Number and digest of token ids, and the digest of the text they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(rows: pd.Series) -> pd.DataFrame:
        def of(ids: np.ndarray) -> tuple[int, str, str]:
            text = vocabulary.decode(ids.tolist()).encode("utf-8")
            return len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(text).hexdigest()

        return pd.DataFrame([of(r) for r in rows], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, folder, "documents")
    ids = bpe.encode_texts(F.col("text"), vocabulary)
    coded = docs.select("doc_id", _digests(ids, vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return ann.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, neighbours=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).select("doc_id", "mix.*")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document with a proof that it belongs to the table, and whether altered documents still pass.

    For the proof, one document in seven is altered: its ``n_chars`` is one too high.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(altered, digest(F.col("n_chars") + 1)).alias("altered")
    )
    proven = merkle.merkle_proofs(leaves, "leaf", tree="lang", order="doc_id")
    path = F.col("proof.path")
    return proven.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(merkle.siblings(path), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("altered", "leaf"), path).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    vectors = centroids.whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 1024)
    found = centroids.cluster_vectors(vectors, F.sha2(F.concat_ws(":", F.lit(3), "vec_id"), 256))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, such that the shards hold about the same number of bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("same_text"),
    )
    dealt = sharding.shard_by_size(docs, F.col("size"), F.col("same_text"), shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
