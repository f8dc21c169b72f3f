"""Cut raw fixed-width lines into trimmed text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.functions.text import duckdb_trim, path_token, trim_blank
from wxarchive.schema import DECODED_COLUMNS, FIELD_LAYOUT, MIN_LINE_LENGTH


_SLICES = {name: (start, end) for name, start, end in FIELD_LAYOUT}


# Any control character below U+0020 (tab, carriage return, ...).
_CONTROL = "[\\x00-\\x1f]"


def field_text(value: Column | str, name: str) -> Column:
    """One decoded field of a line: its slice with blanks trimmed at both ends.

    Blanks are all characters up to U+0020.  Most lines hold no control
    character at all, or one at their end; without any, the plain space trim
    gives the same result at a third of the cost of trimming a character set.
    All fields but the last share one condition, which Spark computes once.
    """
    line = F.col(value) if isinstance(value, str) else value
    start, end = _SLICES[name]
    if end is None:
        raw = searched = F.substr(line, F.lit(start + 1))
    else:
        raw = F.substr(line, F.lit(start + 1), F.lit(end - start))
        searched = F.substr(line, F.lit(1), F.lit(MIN_LINE_LENGTH))
    return F.when(~searched.rlike(_CONTROL), F.trim(raw)).otherwise(trim_blank(raw))


def field_slices(value: Column | str = "value") -> list[Column]:
    """The twelve trimmed text fields of a line, named as decoded."""
    return [field_text(value, name).alias(name) for name, _, _ in FIELD_LAYOUT]


def station_columns(path: Column | str = "file_path") -> list[Column]:
    """usaf and wban: the first two '-'-separated tokens of the file name."""
    return [path_token(path, 0).alias("usaf"), path_token(path, 1).alias("wban")]


def is_decodable(value: Column | str = "value") -> Column:
    """A line can be decoded when it has at least the minimum length."""
    line = F.col(value) if isinstance(value, str) else value
    return F.length(line) >= MIN_LINE_LENGTH


def decode_fixed_width(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode every line of ``lines`` (file_path, value) that is long enough.

    Shorter lines are dropped.  Each field is trimmed but not converted, and
    the station ids come from the file name.  ``carry`` names extra input
    columns to keep after the decoded ones.
    """
    return lines.where(is_decodable()).select(
        *field_slices(), *station_columns(), *[F.col(c) for c in carry]
    )


def duckdb_decoded_lines(source: str = "station_lines") -> str:
    """DuckDB statement: every line of ``source`` with its decoded fields.

    Keeps file_path and value and adds the twelve trimmed fields and the
    station tokens; short lines give fields too (callers filter on length).
    """
    fields = []
    for name, start, end in FIELD_LAYOUT:
        raw = f"substr(value, {start + 1})" if end is None else f"substr(value, {start + 1}, {end - start})"
        fields.append(f"{duckdb_trim(raw)} AS {name}")
    tokens = "string_split(regexp_extract(file_path, '[^/]*$'), '-')"
    return (
        "SELECT file_path, value, "
        + ", ".join(fields)
        + f", {tokens}[1] AS usaf, {tokens}[2] AS wban FROM {source}"
    )


# DuckDB SQL for the same result, over a DuckDB view station_lines: the decoded fields of every
# line long enough to decode.
DECODE_FIXED_WIDTH_SQL = f"""
SELECT {", ".join(DECODED_COLUMNS)}
FROM ({duckdb_decoded_lines()}) d
WHERE length(value) >= {MIN_LINE_LENGTH}
"""
