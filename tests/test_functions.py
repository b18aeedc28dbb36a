import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sarraf.functions import jalali, normal
from sarraf.functions.numbers import amount, integer, percent, yield_fraction
from sarraf.functions.text import grid_text, letters_text, light_text, ticker_key


def test_anchor_dates():
    assert jalali.py_to_gregorian(1404, 1, 1) == dt.date(2025, 3, 21)
    assert jalali.py_from_gregorian(dt.date(2025, 3, 20)) == (1403, 12, 30)
    with pytest.raises(ValueError):
        jalali.py_to_gregorian(1404, 7, 31)


def test_python_round_trip_over_four_centuries():
    day = dt.date(1821, 3, 21)
    expected = (1200, 1, 1)
    for _ in range(146097):
        y, m, d = jalali.py_from_gregorian(day)
        assert (y, m, d) == expected
        assert jalali.py_to_gregorian(y, m, d) == day
        day += dt.timedelta(days=1)
        if d < jalali.py_month_length(y, m):
            expected = (y, m, d + 1)
        elif m < 12:
            expected = (y, m + 1, 1)
        else:
            expected = (y + 1, 1, 1)


def test_spark_calendar_matches_python(spark):
    days = spark.range(-30000, 40000).select(F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    out = days.select("d", jalali.to_text("d").alias("j")).withColumn(
        "back", jalali.parse_text("j")).collect()
    for row in out:
        y, m, d = jalali.py_from_gregorian(row.d)
        assert row.j == f"{y:04d}-{m:02d}-{d:02d}"
        assert row.back == row.d


def test_parse_jalali_text_forms(spark):
    df = spark.createDataFrame(
        [("1403/12/30",), ("۱۴۰۳-۱۲-۳۰",), ("1403/12/30 10:00",), ("1404/07/31",), ("0",), (None,), ("1404/02/31",)],
        "t string")
    got = [r.d for r in df.select(jalali.parse_text("t").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 20)] * 3 + [None, None, None, dt.date(2025, 5, 21)]


def test_text_profiles(spark):
    raw = " ك‌ي  ۱۲٣  x "
    df = spark.createDataFrame([(raw,), (None,)], "s string")
    r = df.select(grid_text(F.col("s")).alias("g"), light_text(F.col("s")).alias("l"),
                  letters_text(F.col("s")).alias("t"), ticker_key(F.col("s")).alias("k")).collect()
    assert r[0].g == "کی 123 x".replace("کی", "كي")
    assert r[0].l == "ك‌ي 12٣ x"
    assert r[0].t == " ک‌ی  ۱۲٣  x "
    assert r[0].k == "کی ۱۲٣ x"
    assert (r[1].g, r[1].l, r[1].t, r[1].k) == ("", None, None, None)


def test_numbers(spark):
    df = spark.createDataFrame([("1,234/56",), ("۱,۰۰۰",), ("33/72%",), ("abc",), ("18%",), ("1e5",)], "s string")
    r = df.select(amount(F.col("s")).alias("a"), integer(F.col("s")).alias("i"), percent(F.col("s")).alias("p"),
                  yield_fraction(F.col("s")).alias("y")).collect()
    assert r[0].a == pytest.approx(1234.56) and r[0].i is None
    assert r[1].a == 1000.0 and r[1].i == 1000
    assert r[2].y == pytest.approx(0.3372) and r[2].p is None
    assert r[3].a is None and r[3].y is None
    assert r[4].p == 18.0
    assert r[5].a is None


def test_normal_cdf_against_erfc(spark):
    xs = [i / 100.0 for i in range(-4000, 4001, 7)]
    for x in xs:
        assert abs(normal.py_cdf(x) - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-14
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", normal.cdf("x").alias("n")).collect()
    for row in got:
        assert row.n == pytest.approx(normal.py_cdf(row.x), abs=1e-15)
