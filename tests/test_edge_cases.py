"""One test per awkward input: lengths, padding, bad fields, odd stations.

Every line here, including the corrupted ones, is made up for the test.
"""

from __future__ import annotations

import pytest
from tests.fixtures import line
from wxarchive.functions.text import parse_integer_text
from wxarchive.operators import decode, requests


def _lines(spark, values, path="2018/010010-99999-2018"):
    return spark.createDataFrame([(path, v) for v in values], "file_path string, value string")


def test_exactly_55_characters_gives_empty_last_field(spark):
    got = decode.decode_fixed_width(_lines(spark, [line()[:55]])).first()
    assert got["prepSix"] == "" and got["prepOne"] == "0"


def test_trailing_junk_and_carriage_return_join_last_field(spark):
    got = decode.decode_fixed_width(_lines(spark, [line() + " junk", line() + "\r"])).collect()
    assert [r["prepSix"] for r in got] == ["0 junk", "0"]


def test_tabs_as_padding_are_trimmed(spark):
    value = "2018\t01\t01\t00\t\t\t100" + line()[19:]
    got = decode.decode_fixed_width(_lines(spark, [value])).first()
    assert (got["year"], got["month"], got["day"], got["hour"], got["temperature"]) == (
        "2018", "01", "01", "00", "100"
    )


def test_path_without_tokens_gives_null_station(spark):
    got = decode.decode_fixed_width(_lines(spark, [line()], path="2018/notes.txt")).first()
    assert (got["usaf"], got["wban"]) == ("notes.txt", None)


@pytest.mark.parametrize(
    "first,last",
    [("2018", "2017"), ("x", "2018"), (" 2018", "2018"), ("2018.0", "2019"), ("", "2018")],
)
def test_bad_year_ranges_raise(first, last):
    with pytest.raises(ValueError):
        requests.check_year_range(first, last)


def test_year_range_parsing():
    assert requests.check_year_range("+2019", "2020") == (2019, 2020)
    assert parse_integer_text("2147483648") is None
    assert parse_integer_text("-2147483648") == -(2**31)
