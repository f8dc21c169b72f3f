"""Live yearly station maxima over streamed station lines.

The maxima live in the streaming aggregation's state, kept in the query's
checkpoint.  The query itself only needs a sink that discards its updates
(``noop``); the current maxima are read back from the checkpoint with Spark's
state data source.  What is read is the state as of the last committed
micro-batch, so a stopped or restarted query shows exactly the maxima of the
lines it has consumed, even before any new line arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxarchive.functions.text import duckdb_integer
from wxarchive.operators.aggregates import yearly_max_temperature
from wxarchive.operators.validate import VALID_OBSERVATIONS_SQL, valid_observations

# DuckDB SQL for the same result, over a DuckDB view station_lines: the maxima once every line has
# streamed in.
YEARLY_MAX_OF_LINES_SQL = f"""
SELECT year, usaf, max(t) AS max_temperature
FROM (SELECT year, usaf, {duckdb_integer("temperature")} AS t FROM ({VALID_OBSERVATIONS_SQL}) v) p
WHERE t <> -9999
GROUP BY year, usaf
"""


def streaming_yearly_max(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: highest reading per year and usaf.

    No watermark: a line arriving late for any year still raises that year's
    maximum, so state holds one row per station-year (bounded by stations
    times years, not by lines).  Each micro-batch is pre-aggregated per task
    before it meets the state store.
    """
    return yearly_max_temperature(valid_observations(lines))


def start_yearly_max(
    lines: DataFrame,
    checkpoint: str,
    *,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start (or resume, with the same checkpoint) the live maxima query."""
    writer = (
        streaming_yearly_max(lines)
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits")
    fs = commits.getFileSystem(conf)
    return fs.exists(commits) and any(
        status.getPath().getName().isdigit() for status in fs.listStatus(commits)
    )


def current_yearly_max(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The maxima held in the query's state as of its last committed batch.

    Before the first batch commits there is no state yet: the result is then
    empty, with the same columns.
    """
    if not _has_committed_batch(spark, checkpoint):
        return spark.createDataFrame([], "year int, usaf string, max_temperature int")
    state = spark.read.format("statestore").load(checkpoint)
    value_field = state.schema["value"].dataType.fieldNames()[0]
    return state.select(
        F.col("key.year").alias("year"),
        F.col("key.usaf").alias("usaf"),
        F.col("value").getField(value_field).alias("max_temperature"),
    )
