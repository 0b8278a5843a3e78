"""Column functions: the null-token rule, year parsing, pre-filters and name stripping."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantline.functions.dates import leading_year, year_at_least_prefilter
from grantline.functions.nulls import EMPTY_ONLY, NULL_TOKENS, apply_null_tokens
from grantline.functions.text import display_name, strip_white_space


def test_null_tokens_exact_match(spark):
    values = ["NA", "None", "n/a", "", "Nan", "Null", "na", " NA", "NA ", "#N/A N/A", "x", None, "it's", "a\\b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in apply_null_tokens(df, NULL_TOKENS).collect()]
    want = [None if v in NULL_TOKENS else v for v in values]
    assert got == want
    kept = [r.v for r in apply_null_tokens(df, EMPTY_ONLY).collect()]
    assert kept == [None if v == "" else v for v in values]


def test_leading_year(spark):
    cases = {
        "2015-01-06": 2015, "2019-02-30": 2019, "2018-06-12 00:00:00": 2018, "2105-01-01": 2105,
        "0000-00-00": 0, "201": None, "unknown": None, "n/a": None, " 2015": None, "２０１５-01-01": None,
        "1074-05-01": 1074, "2015": 2015,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r.d: r.y for r in df.select("d", leading_year(F.col("d")).alias("y")).collect()}
    assert got == {**cases, None: None}


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet="0123456789-: aN/", min_size=0, max_size=12),
            st.text(min_size=0, max_size=6),
            st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
        ),
        min_size=1,
        max_size=60,
    ),
    st.integers(min_value=1000, max_value=9999),
)
def test_year_prefilter_never_drops_a_kept_row(spark, values, first_year):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    check = df.select(
        (leading_year(F.col("d")) >= F.lit(first_year)).alias("kept"),
        year_at_least_prefilter(F.col("d"), first_year).alias("pre"),
    )
    for row in check.collect():
        if row.kept:
            assert row.pre


def test_strip_matches_python_strip_for_every_bmp_character(spark):
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    rows = [(c + "a" + c + " b" + c,) for c in chars]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(strip_white_space(F.col("s")).alias("t")).collect()]
    want = [s.strip() for (s,) in rows]
    mismatched = [(hex(ord(c)), g, w) for c, g, w in zip(chars, got, want) if g != w]
    assert mismatched == []


def test_display_name(spark):
    # Invented name parts.
    rows = [("Ann", "Lee"), (None, "Roe"), ("\tZoe ", "Day　"), (None, None), (" ", "None"), ("NA ", None), ("Bo", "  Kim")]
    df = spark.createDataFrame(rows, "f string, l string")
    got = [r.n for r in df.select(display_name(F.col("f"), F.col("l")).alias("n")).collect()]
    assert got == ["Ann Lee", "Roe", "Zoe  Day", None, None, None, "Bo   Kim"]
    kept = [r.n for r in df.select(display_name(F.col("f"), F.col("l"), EMPTY_ONLY).alias("n")).collect()]
    assert kept == ["Ann Lee", "Roe", "Zoe  Day", None, "None", "NA", "Bo   Kim"]


def test_cluster_settings_scale_with_input():
    from grantline.session import cluster_settings

    small = cluster_settings(total_cores=64, input_terabytes=0.01)
    large = cluster_settings(total_cores=8000, input_terabytes=100)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 256
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
