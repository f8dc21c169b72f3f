"""Shared working folders for jobs that write.

Jobs that need scratch space (a fresh archive root, streaming checkpoints,
lineage cuts) place it under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor.  Nothing machine-local is used.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FINISHED = "_FINISHED"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/wxarchive/{label}-{uuid.uuid4().hex[:12]}"


def keep_report(report: DataFrame, label: str) -> tuple[int, str]:
    """Store every row of a report in a fresh folder; returns its row count and the folder."""
    spark = report.sparkSession
    path = fresh_dir(spark, label)
    report.write.parquet(path)
    return spark.read.parquet(path).count(), path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that its path names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def _contents_key(spark: SparkSession, locations: list[str]) -> str:
    """A digest of the path, size and time of change of every file at some locations.

    Spark lists and digests the files, so a table of many files is no burden for the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(locations)
    each = F.xxhash64("path", "length", "modificationTime")
    number, mixed = files.agg(F.count("*"), F.bit_xor(each)).first()
    return sha256(f"{locations} {number} {mixed}".encode()).hexdigest()[:16]


def resumable_dir(spark: SparkSession, label: str, inputs: list[str]) -> str:
    """The folder under the shared root where a job over these inputs keeps its progress.

    It stays the same until the job calls :func:`mark_finished`, so a stopped
    run goes on there.  After that, or when any file of the inputs was added,
    removed or written again, the next run gets a new folder.
    """
    base = f"{shared_root(spark)}/wxarchive/{label}-{_contents_key(spark, inputs)}"
    run = 1
    while exists(spark, f"{base}/run-{run}/{_FINISHED}"):
        run += 1
    return f"{base}/run-{run}"


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Record that the run in a :func:`resumable_dir` is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_FINISHED}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
