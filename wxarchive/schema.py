"""Line layout and stored schema of hourly station observations."""

from __future__ import annotations

from pyspark.sql import types as T

# Fixed-width layout of one raw line: decoded field name, 0-based start and
# exclusive end.  The day slice is three characters wide and the last field
# runs to the end of the line (end None).
FIELD_LAYOUT: list[tuple[str, int, int | None]] = [
    ("year", 0, 4),
    ("month", 5, 7),
    ("day", 8, 11),
    ("hour", 11, 13),
    ("temperature", 13, 19),
    ("dew", 19, 25),
    ("seaLevel", 25, 31),
    ("windDir", 31, 37),
    ("windSpeed", 37, 43),
    ("skyCoverage", 43, 49),
    ("prepOne", 49, 55),
    ("prepSix", 55, None),
]

# A line shorter than this cannot be cut into all twelve fields.
MIN_LINE_LENGTH = 55

# Sentinel for a missing measurement.
MISSING_VALUE = -9999

TIME_FIELDS = ["year", "month", "day", "hour"]

DECODED_COLUMNS = [name for name, _, _ in FIELD_LAYOUT] + ["usaf", "wban"]

# Decoded names that are stored under another name.
STORED_NAMES = {
    "windDir": "windDirection",
    "prepOne": "oneHrPrep",
    "prepSix": "sixHrPrep",
}

MEASUREMENT_COLUMNS = [
    "temperature",
    "dew",
    "seaLevel",
    "windDirection",
    "windSpeed",
    "skyCoverage",
    "oneHrPrep",
    "sixHrPrep",
]

STORED_COLUMNS = TIME_FIELDS + MEASUREMENT_COLUMNS + ["usaf", "wban"]

STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in TIME_FIELDS]
    + [T.StructField(c, T.StringType()) for c in MEASUREMENT_COLUMNS]
    + [T.StructField("usaf", T.StringType()), T.StructField("wban", T.StringType())]
)

LINES_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("value", T.StringType())]
)

# Archive layout: one directory level per partition column, in this order.
ARCHIVE_PARTITIONING = ["year", "usaf"]
