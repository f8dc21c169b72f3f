"""Small station files built for the tests (invented rows).

The golden set: five stations, years 2017 and 2018, ten requested files of
which six exist (one empty) and four are missing; 17 lines, 6 of them
rejected by the time checks.
"""

from __future__ import annotations

import os

GOLDEN_FILES = {
    "2017/010010-99999-2017": [
        "2017 07 01 12   150    80 10132   270    31     4     0 -9999",
        "2017 12 31 23   -20   -60 10088    90    52     8 -9999 -9999",
    ],
    "2018/010010-99999-2018": [
        "2018 01 01 00    99    10 10120   180    20     0     0     0",
        "2018 07 01 12   100    40 10140   200    15     2     0 -9999",
        "2018 07 02 12   100    45 10141   210    18     2     0 -9999",
        "2018 07 03 12 -9999 -9999 10150   220    10     2     0 -9999",
        "YYYY 07 04 12   900    40 10140   200    15     2     0     0",
        "2018 13 01 00   901    40 10140   200    15     2     0     0",
        "2018 00 01 00   902    40 10140   200    15     2     0     0",
        "2018 01 32 00   903    40 10140   200    15     2     0     0",
        "2018 01 00 00   904    40 10140   200    15     2     0     0",
        "2018 01 01 24   905    40 10140   200    15     2     0     0",
    ],
    "2018/010014-99999-2018": [
        "2018 02 31 00   -50   -90  9990    10    70     8     3    12",
        "2018 03 01 00   -70  -110  9985    20    75     8     1     9",
        "2017 12 31 23   -10   -30 10001    30    40     6     0     0",
    ],
    "2018/010014-00001-2018": [
        "2018 03 02 00   -40   -80 10010    40    33     7     0     0",
    ],
    "2018/010020-99999-2018": [
        "2018 01 01 00 -9999 -9999 -9999 -9999 -9999 -9999 -9999 -9999",
    ],
    "2018/010030-99999-2018": [],
}

GOLDEN_STATIONS = ["010010-99999", "010014-99999", "010014-00001", "010020-99999", "010030-99999"]
GOLDEN_YEARS = [2017, 2018]

# (year, usaf, max_temperature) expected from the golden files.
GOLDEN_MAXIMA = [
    (2017, "010010", 150),
    (2017, "010014", -10),
    (2018, "010010", 100),
    (2018, "010014", -40),
]


def golden_lines() -> list[tuple[str, str]]:
    return [(path, line) for path, lines in GOLDEN_FILES.items() for line in lines]


def write_raw_root(root: str, files: dict[str, list[str]]) -> None:
    """Write each file under ``root`` with '\\n' line ends (an empty list gives an empty file)."""
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def line(year="2018", month="01", day="01", hour="00", temperature="100", rest=None) -> str:
    """A 61-character line with the given leading fields."""
    fields = rest or ["40", "10140", "200", "15", "2", "0", "0"]
    text = f"{year:>4} {month:>2} {day:<3}{hour:>2}{temperature:>6}" + "".join(f"{f:>6}" for f in fields)
    return text
