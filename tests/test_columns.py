from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    count_from_text,
    day_key,
    drop_last_char,
    parse_percent,
    percent_text,
    rounded_decimal_growth,
    rounded_units,
    shift_day,
)
from tests.fixtures import ts


def _exact(n: int, d: int, s: int) -> int:
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    return int(q.scaleb(s))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.sampled_from([2, 3, 5]))
def test_rounded_units_is_exact_half_away_from_zero(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_units("n", "d", scale)).collect()]
    assert got == [_exact(n, d, scale) for n, d in pairs]


def test_ties_and_zero_divisor(spark):
    df = spark.createDataFrame([(29, 200), (-100, 800), (1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_units("n", "d", 2)).collect()]
    assert got == [15, -13, 13, None, None]
    texts = [r[0] for r in df.select(percent_text("n", "d")).collect()]
    assert texts == ["15%", "-13%", "13%", None, None]


def test_growth_rounds_before_comparing(spark):
    df = spark.createDataFrame([("15", "17.93"), ("15", "17.92"), ("20", "23.9")], "b string, a string")
    out = [r[0] for r in df.select(rounded_decimal_growth(F.col("a").cast("decimal(18,6)"),
                                                          F.col("b").cast("decimal(18,6)"))).collect()]
    assert out == [0.2, 0.19, 0.2]


def test_text_helpers(spark):
    df = spark.createDataFrame([("杭州市 ", " 17.93%", " 00123 "), ("市", "N/A", "\\N"), ("", "20", ""), (None, None, None)],
                               "c string, r string, v string")
    rows = df.select(drop_last_char("c"), parse_percent("r").cast("string"), count_from_text("v")).collect()
    assert [tuple(r) for r in rows] == [("杭州市", "17.930000000000000000", 123), ("", None, None), ("", "20.000000000000000000", None),
                                        (None, None, None)]


def test_day_key_uses_month_not_minute(spark):
    df = spark.createDataFrame([(ts("20260304", 5, 6),)], "t timestamp_ntz")
    assert df.select(day_key("t")).first()[0] == "20260304"
    assert shift_day("20261001", -2) == "20260929"


def test_shares_and_counts_are_read_exactly(spark):
    rows = [("19.9999999%", "12\n"), ("19." + "9" * 40 + "%", "12"), ("99999999999999%", " 007 ")]
    got = spark.createDataFrame(rows, "r string, v string").select(parse_percent("r").alias("r"), count_from_text("v").alias("v")).collect()
    assert 19.99 < got[0].r < 20 and 19.99 < got[1].r < 20 and got[2].r == 99999999999999
    assert [r.v for r in got] == [None, 12, 7]


def test_growth_uses_every_decimal_of_a_share(spark):
    rows = [("20%", "23.8999999%"), ("20%", "23.9%"), ("0.000000000000000003%", "0.000000000000000004%"), ("0%", "5%"), ("99999999999999999999%", "99999999999999999999%"), (None, "3%")]
    df = spark.createDataFrame(rows, "b string, a string")
    assert [r[0] for r in df.select(rounded_decimal_growth(parse_percent("a"), parse_percent("b"))).collect()] == [0.19, 0.2, 0.33, None, 0.0, None]
