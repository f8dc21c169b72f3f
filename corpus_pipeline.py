"""Prepare a training corpus from the table ``documents``.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, the sources are mixed to their target weights, and the texts
are encoded.  Each stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive import workspace
from wxarchive.llm import bpe, jobs, mixing, pii, simhash, toxicity
from wxarchive.sources.tables import read_table


# Documents sent to a Python worker at once, and their bytes: whole texts are long, so Spark's usual
# 10,000 rows take much memory.
DOCUMENTS_PER_BATCH = 1_000
BYTES_PER_BATCH = 4 * 1024 * 1024


def _send_small_batches(spark: SparkSession) -> None:
    """Set the session's batch size, which Spark reads only when the stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers, trained on the table ``labels``, do not reject.

    A null text is judged like an empty one; equal texts are judged alike.
    """
    _send_small_batches(spark)
    chain = jobs.toxicity_chain(spark, sf_dir, docs)
    return docs.where(toxicity.toxicity(F.col("text"), chain)["toxic"] < jobs.TOXIC_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, one document with the smallest id.

    Null ids come last and repeated ids are documents of their own.  Texts
    without words, null ones too, are copies of each other.
    """
    _send_small_batches(spark)
    # Ids may be null or repeated, so each row gets a key of its own, which must not change when it is read again.
    path = f"{workspace.fresh_dir(spark, 'near-copies')}/keyed"
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")).write.parquet(path)
    keyed = spark.read.parquet(path)
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    kept = simhash.one_of_each_group(keyed, order, text="row.text", shingle_words=4, max_bits=4).select("key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with addresses, numbers and dates that point to a person replaced by their kind.

    Every row stays, and a null text stays null.
    """
    _send_small_batches(spark)
    found = pii.find_personal_data(F.col("text"), jobs.personal_data_tagger())
    masked = docs.withColumn("text", pii.mask_spans(F.col("text"), found))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it.

    Null is a source of its own.  Texts without words, null ones too, are not taken.
    """
    rows = docs.select(F.struct("*").alias("row"))
    mixed = mixing.mix_sources(rows, mixing.word_count(F.col("row.text")), doc_id="row.doc_id", source="row.source")
    return mixed.select(F.inline(F.array_repeat("row", F.col("mix.copies").cast("int"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts, none for a null text; a column ``token_ids`` is replaced."""
    _send_small_batches(spark)
    return docs.withColumn("token_ids", bpe.encode_texts(F.col("text"), jobs.default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    root = workspace.fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
