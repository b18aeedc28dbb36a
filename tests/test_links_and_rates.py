import datetime as dt

from pyspark.sql import functions as F

from sarraf.operators import bonds


def test_rate_as_of_takes_latest_snapshot_on_or_before(spark):
    rates = spark.createDataFrame([(dt.date(2024, 1, 10), 0.30), (dt.date(2024, 1, 20), 0.35)],
                                  "snapshot_date date, risk_free_rate double")
    boards = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 10),), (dt.date(2024, 1, 15),),
                                    (dt.date(2024, 2, 1),)], "snapshot_date date")
    got = {r.snapshot_date: r.risk_free_rate for r in bonds.rate_as_of(boards, rates).collect()}
    assert got == {dt.date(2024, 1, 10): 0.30, dt.date(2024, 1, 15): 0.30, dt.date(2024, 2, 1): 0.35}


def test_a_rate_holds_until_the_next_snapshot(spark):
    day = dt.date(2024, 1, 1)
    rates = spark.createDataFrame([(day, 0.3), (day + dt.timedelta(3), None), (day + dt.timedelta(5), 0.4)],
                                  "snapshot_date date, risk_free_rate double")
    until = F.lit(day + dt.timedelta(6))
    got = sorted((r.day - day).days for r in bonds.daily_rates(rates, until).collect())
    assert got == list(range(7))
    assert bonds.daily_rates(rates.limit(0), until).count() == 0
    early = bonds.daily_rates(rates, F.lit(None).cast("date"))
    assert early.count() == 6  # without an end, the last rate has its own day
