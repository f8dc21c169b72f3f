"""Session settings recommended for large archives.

The jobs rely on adaptive execution for three decisions taken at run time:
broadcasting a small side only when its measured size is under the
threshold, splitting hot partitions of joins and rebalanced writes, and
merging tiny shuffle partitions.  These are Spark defaults in recent
releases; the settings below pin them and size partitions for large inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.orc.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_cluster_settings(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and any overrides) to a session builder.

    ``spark.checkpoint.dir`` is left to the cluster: it must name shared
    storage, and the writing jobs read it from the session.
    """
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder
