"""Spark jobs for hourly weather-station observations.

Raw station-year files hold fixed-width lines.  The package decodes them,
keeps the lines whose time fields are valid, appends the kept observations to
an ORC archive partitioned by year and station, and answers yearly questions
over that archive (highest temperature per station, row counts, ranks, ...).

Everything is expressed with DataFrame / SQL operators so that Catalyst can
prune columns, push filters into scans and plan partial aggregations.

Entry points: :mod:`wxarchive.plans.jobs` (one function per job, reading a
folder of tables) and ``python -m wxarchive <job> <tables> <output>``.
"""

from wxarchive.schema import (
    DECODED_COLUMNS,
    FIELD_LAYOUT,
    MIN_LINE_LENGTH,
    MISSING_VALUE,
    STORED_COLUMNS,
    STORED_SCHEMA,
)

__all__ = [
    "DECODED_COLUMNS",
    "FIELD_LAYOUT",
    "MIN_LINE_LENGTH",
    "MISSING_VALUE",
    "STORED_COLUMNS",
    "STORED_SCHEMA",
]
