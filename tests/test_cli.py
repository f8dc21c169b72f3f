"""The command line runs a job and stores its result without overwriting."""

from __future__ import annotations

import os

import pytest

from wxarchive.__main__ import main


def test_job_result_is_written_once(spark, small_tables, tmp_dir):
    out = f"{tmp_dir}/maxima"
    main(["yearly_max_temperature", small_tables, out])
    written = spark.read.parquet(out)
    assert written.columns == ["year", "usaf", "max_temperature"]
    assert written.count() > 0
    with pytest.raises(Exception):
        main(["yearly_max_temperature", small_tables, out])


def test_option_that_a_job_lacks_is_refused():
    with pytest.raises(SystemExit):
        main(["yearly_max_temperature", "tables", "out", "--raw", "raw"])
