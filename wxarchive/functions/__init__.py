"""Column expressions shared by the operators (all JVM-side built-ins)."""

from wxarchive.functions.text import (
    INTEGER_PATTERN,
    is_integer_text,
    leading_segment,
    parse_integer,
    parse_integer_text,
    path_token,
    trim_blank,
)

__all__ = [
    "INTEGER_PATTERN",
    "is_integer_text",
    "leading_segment",
    "parse_integer",
    "parse_integer_text",
    "path_token",
    "trim_blank",
]
