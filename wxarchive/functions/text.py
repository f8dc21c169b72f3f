"""Text helpers: trimming, the integer rule and file-path tokens.

All helpers return ``Column`` expressions built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020 (space, tab, CR, other controls):
# these are stripped from both ends of a decoded field.
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

# An integer text: optional sign, then one or more ASCII digits, nothing else.
# \A and \z anchor the whole text (``$`` would accept a trailing newline).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_PY_INTEGER = re.compile(r"[+-]?[0-9]+")
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends; never returns null for text."""
    return F.btrim(_col(c), F.lit(BLANK_CHARS))


def parse_integer(c: Column | str) -> Column:
    """Integer value of a text, or null unless it is an in-range integer text.

    ``try_cast`` alone also accepts surrounding blanks and rejects nothing on
    overflow, so the pattern guard comes first and ``try_cast`` handles range.
    """
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer within the signed 32-bit range."""
    return F.coalesce(parse_integer(c).isNotNull(), F.lit(False))


def path_token(path: Column | str, index: int) -> Column:
    """The index-th '-'-separated token of the last path segment, null if absent."""
    name = F.substring_index(_col(path), "/", -1)
    return F.get(F.split(name, "-"), index)


def leading_segment(path: Column | str) -> Column:
    """Text before the first '/' of a path (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", 1)


def parse_integer_text(text: str | None) -> int | None:
    """Driver-side twin of :func:`parse_integer` for scalar job parameters."""
    if text is None or not _PY_INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def duckdb_integer(expr: str) -> str:
    """The integer rule written in DuckDB SQL, for the DuckDB statements the tests compare with.

    DuckDB's own casts accept '5.0', '1e2' and hex, so the pattern guard comes
    first; HUGEINT holds any digit string short enough to matter.
    """
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({expr} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(TRY_CAST({expr} AS HUGEINT) AS INTEGER) END"
    )


def duckdb_trim(expr: str) -> str:
    """Strip characters up to U+0020 from both ends, in DuckDB SQL."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
