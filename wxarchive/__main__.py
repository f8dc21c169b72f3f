"""Run one job from the command line and store its result.

    spark-submit --py-files wxarchive.zip wxarchive/__main__.py <job> <tables folder> <output>
    python -m wxarchive yearly_max_temperature /data/tables /data/out/maxima --format orc
    python -m wxarchive ingest_station_files /data/tables /data/out/loaded --raw /data/raw --archive /data/archive
    python -m wxarchive yearly_max_of_archive /data/archive /data/out/maxima --years 2016 2018

``<job>`` is any entry point of :mod:`wxarchive.plans.jobs`; the result is
written with the chosen format (Parquet by default) and never overwrites an
existing output.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from wxarchive.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wxarchive", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet inputs, or the archive to report on")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc"])
    parser.add_argument("--archive", help="archive root to append to")
    parser.add_argument("--raw", help="root of the raw text files to ingest")
    parser.add_argument("--years", nargs=2, metavar=("FIRST", "LAST"), help="years to report on")
    args = parser.parse_args(argv)
    first, last = args.years or (None, None)
    given = {"archive_root": args.archive, "raw_root": args.raw, "first": first, "last": last}
    options = {name: value for name, value in given.items() if value is not None}
    try:
        inspect.signature(getattr(jobs, args.job)).bind(None, args.tables, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")

    spark = SparkSession.builder.appName(f"wxarchive-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **options)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
