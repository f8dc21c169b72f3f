"""Year-range reports against a brute-force loop, including extreme bounds.

Observations and requests (some deliberately malformed) are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from wxarchive.operators import aggregates
from wxarchive.plans import report


def _observations(spark):
    data = []
    for year, usaf, t in [
        (2016, "A", "10"), (2017, "A", "20"), (2017, "B", "+7"), (2018, "B", "x"),
        (2018, "B", "-9999"), (0, "C", "5"), (-40, "C", "6"), (2147483647, "D", "1"),
        (2020, "A", "3"), (2020, "A", "3"),
    ]:
        data.append((year, 1, 1, 0, t, "", "", "", "", "", "", "", usaf, "99999"))
    schema = ("year int, month int, day int, hour int, temperature string, dew string, seaLevel string, "
              "windDirection string, windSpeed string, skyCoverage string, oneHrPrep string, sixHrPrep string, "
              "usaf string, wban string")
    return spark.createDataFrame(data, schema)


def test_report_matches_brute_force(spark):
    observations = _observations(spark)
    queries = spark.createDataFrame(
        [(1, "2016", "2017"), (2, "-2147483648", "2147483647"), (3, "2018", "2017"),
         (4, " 2018", "2019"), (5, "+2017", "2020"), (6, "2019", "2019"), (7, "-100", "0"),
         (8, "2018.0", "2019"), (9, "99999999999", "1")],
        "query_id bigint, first_year string, last_year string",
    )
    result, refused = report.yearly_temperature_report(queries, observations)
    maxima = [tuple(r) for r in aggregates.yearly_max_temperature(observations).collect()]
    bounds = {1: (2016, 2017), 2: (-(2**31), 2**31 - 1), 5: (2017, 2020), 6: (2019, 2019), 7: (-100, 0)}
    expected = Counter(
        (q, y, u, m) for q, (lo, hi) in bounds.items() for (y, u, m) in maxima if lo <= y <= hi
    )
    assert Counter(tuple(r) for r in result.collect()) == expected
    assert sorted((r["query_id"], r["status"]) for r in refused.collect()) == [
        (3, "empty_range"), (4, "not_integer"), (8, "not_integer"), (9, "not_integer")
    ]
