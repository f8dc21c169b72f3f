"""Named input tables stored as Parquet in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxarchive.schema import STORED_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(folder, name))


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines: file_path (relative to the raw root) and value (the line)."""
    return read_table(spark, folder, "station_lines").select("file_path", "value")


def station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the files under the raw root: file_path, modified_at."""
    return read_table(spark, folder, "station_files")


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest requests: run_id, started_at, years, stations."""
    return read_table(spark, folder, "ingest_runs")


def year_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Year-range requests: query_id, first_year, last_year (as typed)."""
    return read_table(spark, folder, "year_queries")


def observation_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations kept as a Parquet table, in stored column order."""
    return read_table(spark, folder, "observation_archive").select(*STORED_COLUMNS)
