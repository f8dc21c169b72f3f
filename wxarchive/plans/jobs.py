"""Job entry points: each takes a session and the folder holding the input
tables (``<folder>/<name>.parquet``) and returns the job's result DataFrame.

Jobs that write place their output in a folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``): a fresh one, or for restartable
jobs the one that belongs to their inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wxarchive import workspace
from wxarchive.operators import (
    aggregates,
    audit,
    climate,
    decode,
    duplicates,
    gaps,
    quantiles,
    ranking,
    readings,
    reconcile,
    requests,
    spells,
    station_years,
    validate,
)
from wxarchive.plans import ingest, report, sql_views
from wxarchive.sources import archive, raw_files, tables
from wxarchive.streaming import archive_stream, max_temperature, silence, sources


def yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Highest valid temperature per station (usaf) and year of the archive."""
    return aggregates.yearly_max_temperature(tables.observation_archive(spark, folder))


def strict_yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly maxima; a year holding an unreadable temperature fails and is logged."""
    maxima, failed = aggregates.strict_yearly_max_temperature(tables.observation_archive(spark, folder))
    aggregates.report_failed_years(failed)
    return maxima


def year_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per archived year."""
    return aggregates.year_row_count(tables.observation_archive(spark, folder))


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per year and usaf partition."""
    return aggregates.partition_row_counts(tables.observation_archive(spark, folder))


def monthly_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per year and month."""
    return aggregates.monthly_row_counts(tables.observation_archive(spark, folder))


def temperature_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading ranked within its station-year, hottest first."""
    return ranking.temperature_rank(tables.observation_archive(spark, folder))


def hottest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows tying for their station's yearly maximum."""
    return ranking.hottest_observations(tables.observation_archive(spark, folder))


def result_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 yearly maxima ordered by year, then usaf."""
    maxima = aggregates.yearly_max_temperature(tables.observation_archive(spark, folder))
    return aggregates.result_preview(maxima)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly maxima answered in SQL over the registered views."""
    return sql_views.sql_over_views(spark, tables.observation_archive(spark, folder))


def temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Integer temperature readings of the archive."""
    return readings.temperature_readings(tables.observation_archive(spark, folder))


def repeated_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Station hours stored more than once, with copies and distinct variants."""
    return duplicates.repeated_observations(tables.observation_archive(spark, folder))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each station observed in a year against the hours of that year."""
    return station_years.station_year_coverage(tables.observation_archive(spark, folder))


def yearly_extremes_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's highest and lowest temperature of a year with every time it was read."""
    return station_years.yearly_extremes_with_time(tables.observation_archive(spark, folder))


def daily_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The archive condensed to one row per station and day."""
    return climate.daily_station_summary(tables.observation_archive(spark, folder))


def monthly_temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's mean temperature against the station's usual one in that calendar month."""
    return climate.monthly_temperature_anomalies(tables.observation_archive(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of hours that a station did not observe."""
    return gaps.observation_gaps(tables.observation_archive(spark, folder))


def filled_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """A complete hourly series of temperatures per station, with missing hours interpolated and marked."""
    return gaps.filled_temperatures(tables.observation_archive(spark, folder))


def warm_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of days on which a station was warmer than usual."""
    return spells.warm_spells(tables.observation_archive(spark, folder))


def station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each station's temperatures shifted most."""
    return spells.station_breaks(tables.observation_archive(spark, folder))


def decode_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable raw line cut into its twelve trimmed fields and station ids."""
    return decode.decode_fixed_width(tables.station_lines(spark, folder))


def valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that pass the time checks, as stored observations."""
    return validate.valid_observations(tables.station_lines(spark, folder))


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of each station and year that the archive lacks, has without a source, or holds differently."""
    return reconcile.reconcile_archive(valid_observations(spark, folder), tables.observation_archive(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that are dropped, with the first reason."""
    return validate.rejected_lines(tables.station_lines(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file: line, stored, reject and reading counts."""
    return audit.file_quality_report(
        tables.station_files(spark, folder), tables.station_lines(spark, folder)
    )


def lines_outside_file_year(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines dated outside the year named by their file."""
    return audit.lines_outside_file_year(tables.station_lines(spark, folder))


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per listed file."""
    return audit.file_line_counts(tables.station_files(spark, folder), tables.station_lines(spark, folder))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return requests.requested_file_manifest(
        tables.ingest_runs(spark, folder), tables.station_files(spark, folder)
    )


def requested_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each run expanded into the station-year files it requests."""
    return _manifest(spark, folder)


def scan_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every existing requested file, tagged with run and station."""
    return ingest.scan_station_files(_manifest(spark, folder), tables.station_lines(spark, folder))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and requested file: loaded or missing, with its line count."""
    return audit.source_audit(_manifest(spark, folder), tables.station_lines(spark, folder))


def loaded_file_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: requested, loaded and missing file counts."""
    return audit.loaded_file_count(tables.ingest_runs(spark, folder), _manifest(spark, folder))


def temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How cold, usual and hot each calendar month is, for every valid year-range request; refusals are logged."""
    summaries = workspace.fresh_dir(spark, "temperature-summaries")
    quantiles.store_summaries(tables.observation_archive(spark, folder), summaries)
    queries = tables.year_queries(spark, folder)
    report.report_refused(requests.validate_year_queries(queries).where("status <> 'ok'"))
    return quantiles.temperature_quantiles(spark, queries, summaries)


def validate_year_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every year-range request."""
    return requests.validate_year_queries(tables.year_queries(spark, folder))


def yearly_temperature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly station maxima for each valid year-range request; refusals are logged."""
    result, refused = report.yearly_temperature_report(
        tables.year_queries(spark, folder), tables.observation_archive(spark, folder)
    )
    report.report_refused(refused)
    return result


def yearly_max_in_range(
    spark: SparkSession, folder: str, first: str = "2018", last: str = "2018"
) -> DataFrame:
    """Yearly station maxima for one checked year range (default 2018 only)."""
    return report.yearly_max_in_range(tables.observation_archive(spark, folder), first, last)


def scan_year(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """All stored rows of one year."""
    return archive.scan_year(tables.observation_archive(spark, folder), year)


def scan_year_range(
    spark: SparkSession, folder: str, first: str = "2016", last: str = "2025"
) -> DataFrame:
    """All stored rows of an inclusive year range; invalid bounds raise ValueError."""
    lo, hi = requests.check_year_range(first, last)
    return archive.scan_year_range(tables.observation_archive(spark, folder), lo, hi)


def archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored observations to a new archive root and read them back."""
    root = workspace.fresh_dir(spark, "archive")
    return archive.write_archive(spark, tables.observation_archive(spark, folder), root)


def archive_bucketed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the observations as a table bucketed by month and read it back."""
    name = f"observations_by_month_{uuid.uuid4().hex[:8]}"
    path = workspace.fresh_dir(spark, "bucketed")
    archive.write_bucketed_by_month(tables.observation_archive(spark, folder), name, path)
    return archive.read_table_in_stored_order(spark, name)


def strict_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Strict ingest into a new archive root; returns the rows it then holds."""
    root = workspace.fresh_dir(spark, "strict-archive")
    ingest.ingest_station_files(
        spark,
        tables.ingest_runs(spark, folder),
        tables.station_files(spark, folder),
        tables.station_lines(spark, folder),
        root,
        strict=True,
    )
    return archive.read_archive(spark, root)


def ingest_station_files(
    spark: SparkSession, folder: str, archive_root: str, raw_root: str | None = None
) -> DataFrame:
    """Append every requested file to the archive; returns what became of each file.

    The requests are the table ``ingest_runs``.  Lines come from the text files
    under ``raw_root``, or without one from the table ``station_lines``.
    """
    runs = tables.ingest_runs(spark, folder)
    if raw_root:
        files = raw_files.list_raw_files(spark, raw_root)
        lines = ingest.read_requested_raw_lines(spark, runs, files, raw_root)
    else:
        files, lines = tables.station_files(spark, folder), tables.station_lines(spark, folder)
    return ingest.ingest_station_files(spark, runs, files, lines, archive_root).audit


def yearly_max_of_archive(spark: SparkSession, archive_root: str, first: str = "2018", last: str = "2018") -> DataFrame:
    """Yearly station maxima for one checked year range of a stored archive."""
    return report.yearly_max_in_range_of_archive(spark, archive_root, first, last)


def _lines_source(folder: str) -> str:
    return sources.exact_glob(tables.table_path(folder, "station_lines"))


def _progress_dir(spark: SparkSession, label: str, folder: str, names: list[str]) -> str:
    return workspace.resumable_dir(spark, label, [tables.table_path(folder, n) for n in names])


def resume_interrupted_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Restart-safe ingest of every request; returns the rows the archive holds.

    A call after a stopped one goes on where that one was, as long as the
    input tables are the same.  A call after a finished one starts anew.
    """
    work = _progress_dir(spark, "resumable-ingest", folder, ["ingest_runs", "station_files", "station_lines"])
    ingest.report_missing(_manifest(spark, folder))
    query = archive_stream.resumable_ingest(
        tables.ingest_runs(spark, folder),
        tables.station_files(spark, folder),
        sources.line_table_stream(spark, _lines_source(folder)),
        f"{work}/archive",
        f"{work}/checkpoint",
        backlog=tables.station_lines(spark, folder),
    )
    query.awaitTermination()
    workspace.mark_finished(spark, work)
    return archive.read_archive(spark, f"{work}/archive")


def stream_station_files_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every station line into an archive of its own; returns the archive's rows.

    A call after a stopped one goes on where that one was; after a finished one, it starts anew.
    """
    work = _progress_dir(spark, "stream-archive", folder, ["station_lines"])
    query = archive_stream.stream_lines_to_archive(
        sources.line_table_stream(spark, _lines_source(folder)),
        f"{work}/archive",
        f"{work}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    workspace.mark_finished(spark, work)
    return archive.read_archive(spark, f"{work}/archive")


def streaming_yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Live yearly maxima over streamed lines; returns the table once caught up.

    A call after a stopped one goes on where that one was; after a finished one, it starts anew.
    """
    work = _progress_dir(spark, "stream-maxima", folder, ["station_lines"])
    query = max_temperature.start_yearly_max(
        sources.line_table_stream(spark, _lines_source(folder)), f"{work}/checkpoint", available_now=True
    )
    query.awaitTermination()
    workspace.mark_finished(spark, work)
    return max_temperature.current_yearly_max(spark, f"{work}/checkpoint")


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that have stopped sending, once every line has streamed in.

    A call after a stopped one goes on where that one was; after a finished one, it starts anew.
    """
    work = _progress_dir(spark, "silent-stations", folder, ["station_lines"])
    silence.watch_stations(sources.line_table_stream(spark, _lines_source(folder)), work, available_now=True).awaitTermination()
    workspace.mark_finished(spark, work)
    return silence.silent_stations(spark, work)
