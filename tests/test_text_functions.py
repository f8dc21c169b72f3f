"""The integer rule and path tokens agree with plain Python definitions.

Texts are generated or made up for the test.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from wxarchive.functions.text import parse_integer, parse_integer_text, path_token, trim_blank

TEXTS = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True),
    st.text(alphabet=" \t+-.0123456789e٥x\r", max_size=8),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_parse_integer_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_integer("t")).collect()]
    assert got == [parse_integer_text(t) for t in texts]


def test_trim_blank_strips_controls_only_at_ends(spark):
    df = spark.createDataFrame([("\x00\t a b \r\n",), ("",), ("x",)], "t string")
    assert [r[0] for r in df.select(trim_blank("t")).collect()] == ["a b", "", "x"]


def test_path_tokens(spark):
    df = spark.createDataFrame(
        [("2018/010010-99999-2018",), ("x/y/A1-B2",), ("plain",), ("2018/ 000027-63478-2018",)], "p string"
    )
    got = [(r[0], r[1]) for r in df.select(path_token("p", 0), path_token("p", 1)).collect()]
    assert got == [("010010", "99999"), ("A1", "B2"), ("plain", None), (" 000027", "63478")]


SLICES = st.text(alphabet="+-0123456789 x٥.", min_size=0, max_size=4)


BOUNDS = st.one_of(
    st.integers(min_value=-(2**31) - 5, max_value=2**31 + 5).map(str),
    st.sampled_from(["2018", "+2019", " 2018", "2018.0", "", "abc", "٢٠١٨", "-0", "0002018", "2018\n"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(BOUNDS, BOUNDS), min_size=1, max_size=30))
def test_year_query_verdicts_match_python(spark, pairs):
    from wxarchive.operators.requests import validate_year_queries

    rows = [(i, f, l) for i, (f, l) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "query_id bigint, first_year string, last_year string")
    got = {r["query_id"]: tuple(r)[1:] for r in validate_year_queries(df).collect()}
    for i, f, l in rows:
        lo, hi = parse_integer_text(f), parse_integer_text(l)
        if lo is None or hi is None:
            want = (None, None, None, "not_integer")
        elif lo > hi:
            want = (None, None, None, "empty_range")
        else:
            span = hi - lo + 1
            want = (lo, hi, span if span <= 2**31 - 1 else None, "ok")
        assert got[i] == want, (f, l)
