"""Reports on small hand-made tables, with the expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sarraf.operators import bonds, commodities, equities, equity_reports, indexes, options, pricing
from sarraf.sources import tables as S

DAY = [dt.date(2024, 1, d) for d in range(1, 8)]


def _bars(spark, rows):
    bars = spark.createDataFrame(rows, "ins_code string, date date, close_price double")
    prices = {p: F.col("close_price") for p in equity_reports.ADJUSTED_PRICES}
    return bars.withColumns(prices | {"date_jalali": F.lit("x"), "volume": F.lit(1).cast("long")})


def test_events_scale_only_earlier_prices(spark):
    bars = _bars(spark, [("a", DAY[0], 100.0), ("a", DAY[1], 50.0), ("a", DAY[2], 25.0), ("a", DAY[3], None), ("b", DAY[0], 7.0),
                         ("a", None, 3.0)])
    half = ("a", DAY[1], 50.0, 100.0)
    events = spark.createDataFrame(
        [half, half, ("a", DAY[2], 30.0, 60.0), ("a", DAY[3], 0.0, 5.0), ("a", None, 1.0, 2.0), (None, DAY[3], 1.0, 2.0)],
        "ins_code string, date date, close_price double, not_adjusted_close_price double")
    got = {(r.ins_code, r.date): (r.adjustment_factor, r.close_price, r.close_return)
           for r in equity_reports.adjusted_price_history(bars, events).collect()}
    assert got == {("a", DAY[0]): (0.25, 25.0, None), ("a", DAY[1]): (0.5, 25.0, 0.0), ("a", DAY[2]): (1.0, 25.0, 0.0),
                   ("a", DAY[3]): (1.0, None, None), ("b", DAY[0]): (1.0, 7.0, None), ("a", None): (1.0, 3.0, None)}


def test_holders_enter_leave_and_come_back(spark):
    lists = [("a", DAY[0], "x", 5), ("a", DAY[0], "x", 5), ("a", DAY[0], "y", 1), ("a", DAY[2], "y", 3), ("a", DAY[2], "y", 4),
             ("a", DAY[5], "x", 2), ("a", DAY[5], "y", 7), ("b", DAY[1], "x", 9)]
    history = spark.createDataFrame(lists, "ins_code string, request_date date, name string, shares_no long")
    got = {tuple(r) for r in equity_reports.shareholder_changes(history).collect()}
    assert got == {("a", DAY[2], DAY[0], "x", "left", 5, None, -5), ("a", DAY[2], DAY[0], "y", "increased", 1, 7, 6),
                   ("a", DAY[5], DAY[2], "x", "entered", None, 2, 2)}


def test_hour_candles_equal_those_built_from_five_minutes(spark):
    at = [dt.datetime(2024, 1, 1, 9, m, s) for m, s in ((4, 59), (5, 0), (5, 0), (59, 0))]
    ticks = spark.createDataFrame(
        [("a", at[0], 1, 10.0, 2, False), ("a", at[1], 3, 30.0, 1, False), ("a", at[2], 2, 20.0, 1, False),
         ("a", at[3], 4, 5.0, 0, False), ("a", at[3], 5, 99.0, 9, True), ("a", None, 6, 99.0, 9, False)],
        "ins_code string, trade_ts timestamp_ntz, trade_no long, price double, volume long, canceled boolean")
    got = sorted(tuple(r)[1:] for r in equity_reports.intraday_candles(ticks).collect())
    hour = dt.datetime(2024, 1, 1, 9)
    assert got == [(hour, 10.0, 10.0, 10.0, 10.0, 1, 2, 20.0, 10.0),
                   (hour.replace(minute=5), 20.0, 30.0, 20.0, 30.0, 2, 2, 50.0, 25.0),
                   (hour.replace(minute=55), 5.0, 5.0, 5.0, 5.0, 1, 0, 0.0, None)]
    assert [tuple(r)[1:] for r in equity_reports.intraday_candles(ticks, 60).collect()] == [
        (hour, 10.0, 30.0, 5.0, 5.0, 4, 4, 70.0, 17.5)]
    with pytest.raises(ValueError):
        equity_reports.intraday_candles(ticks, 7)


def test_yields_lie_on_lines_between_bills(spark):
    bill = bonds.TREASURY_BILL_PREFIXES[0]
    rows = [(DAY[2], f"{bill}{i}", DAY[traded], DAY[2] + dt.timedelta(days), ytm) for i, (traded, days, ytm) in enumerate(
        [(1, 10, 0.2), (1, 10, 0.4), (1, 30, 0.5), (0, 20, 0.9), (1, -1, 0.9)])] + [(DAY[2], "other", DAY[1], DAY[6], 0.9)]
    grid = spark.createDataFrame(rows, "snapshot_date date, ticker string, last_traded_date date, maturity_date date, ytm double")
    got = {r.tenor: (r["yield"], r.n_points) for r in bonds.treasury_yield_curve(grid, [5, 10, 20, 20, 30, 31]).collect()}
    assert got == {5: (None, 2), 10: (pytest.approx(0.3), 2), 20: (pytest.approx(0.4), 2), 30: (0.5, 2), 31: (None, 2)}


def test_goods_prices_change_only_from_the_month_before(spark):
    rows = [("g", "1403-01-05", 10.0, 8.0, 1.0), ("g", "1403-01-09", 20.0, 8.0, 3.0), ("g", "1403-02-01", 35.0, 35.0, 2.0),
            ("g", "1403-04-01", 7.0, 0.0, 1.0), ("g", "1403-05-01", None, 5.0, 1.0), (None, "1403-05-01", 1.0, 1.0, 1.0)]
    trades = spark.createDataFrame(
        rows, "goods_name string, date_jalali string, close_price double, supply_base_price double, contract_size double")
    trades = trades.withColumns({"contract_type": F.lit(None).cast("string"), "unit": F.lit("t"), "currency": F.lit("r"),
                                 "supply_volume": F.lit(2.0), "demand": F.lit(3.0)})
    got = {r.month: (r.n_reports, r.mean_price, r.base_premium, r.price_change, r.demand_ratio)
           for r in commodities.monthly_goods_prices(trades).collect()}
    assert got == {"1403-01": (2, 17.5, 17.5 / 8 - 1, None, 1.5), "1403-02": (1, 35.0, 0.0, 1.0, 1.5),
                   "1403-04": (1, 7.0, None, None, 1.5), "1403-05": (1, None, None, None, 1.5)}


def test_members_by_period_with_their_quotes(spark):
    ticks = spark.createDataFrame([("i", "شاخص  كل", 20240102, 90000), ("i", "شاخص كل", 20240101, 90000), ("j", "another", 20240102, 90000)],
                                  "ins_code string, l_val30 string, d_even int, h_even int")
    ticks = ticks.withColumns({c: F.lit(1.0) for c in ("x_dr_niv_j_idx004", "x_ph_niv_j_idx004", "x_pb_niv_j_idx004",
                                                       "x_var_idx_j_rf_v", "index_change")})
    # a: landed open, then closed; b: came back with a new weight; c: left before; d: joins later
    weights = spark.createDataFrame(
        [("i", "a", 1.0, 20231201, None, DAY[0]), ("i", "a", 3.0, 20231201, 20240102, DAY[1]), ("i", "b", 9.0, 20231101, 20231130, DAY[0]),
         ("i", "b", 1.0, 20240101, None, DAY[0]), ("i", "b", 1.0, 20240101, None, DAY[0]), ("i", "c", 5.0, 20231201, 20240101, DAY[1]),
         ("i", "d", 5.0, 20240103, None, DAY[1]), ("j", "b", None, 20231201, None, DAY[0])],
        "index_code string, ins_code string, weight double, from_date int, to_date int, fetched_at date")
    instruments = spark.createDataFrame([(c, c.upper(), c) for c in "ac"], "ins_code string, ticker string, name string")
    days = [("a", 20240101, 5.0, "1"), ("a", 20240102, 6.0, "1"), ("a", 20240102, 7.0, "2"), ("a", 20240103, 8.0, "1"), ("c", 20240102, 8.0, "1")]
    raw = spark.createDataFrame(days, "ins_code string, d_even int, p_closing double, batch_id string")
    prices = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in S.schema("daily_prices")])
    found = indexes.index_members(weights, ticks, instruments, prices).collect()
    assert {(r.index_code, r.index_name, r.ins_code, r.ticker, r.weight_share, r.date, r.close_price) for r in found} == {
        ("i", "شاخص کل", "a", "A", 0.75, DAY[1], 7.0), ("i", "شاخص کل", "b", None, 0.25, None, None), ("j", "another", "b", None, None, None, None)}
    first = indexes.index_members(weights, ticks, instruments, prices, as_of=DAY[0]).collect()
    assert {(r.ins_code, r.weight_share) for r in first if r.index_code == "i"} == {("a", 3 / 9), ("b", 1 / 9), ("c", 5 / 9)}
    bars = spark.createDataFrame([("a", DAY[0], "x", 5.0), ("a", DAY[1], "x", 7.0), ("a", DAY[3], "x", 9.0), ("c", DAY[1], "x", 8.0),
                                  ("c", DAY[0], "x", 4.0)], "ins_code string, date date, date_jalali string, close_price double")
    history = indexes.index_member_history(weights, ticks, bars, instruments)
    assert sorted(map(tuple, history.collect())) == [
        ("i", "a", "A", DAY[0], "x", 5.0), ("i", "a", "A", DAY[1], "x", 7.0), ("i", "c", "C", DAY[0], "x", 4.0)]


def test_contributions_follow_the_periods_without_copying_them_to_all_tasks(spark):
    # a has a short period within a long one, which counts again afterwards; b joins on the third day
    weights = spark.createDataFrame(
        [("i", "a", 1.0, 20231115, None, DAY[0]), ("i", "a", 3.0, 20240102, 20240103, DAY[0]), ("i", "b", 1.0, 20240103, 20240104, DAY[0])],
        "index_code string, ins_code string, weight double, from_date int, to_date int, fetched_at date")
    adjusted = spark.createDataFrame([(c, d, 0.5) for c in "ab" for d in DAY[:5]], "ins_code string, date date, close_return double")
    found = indexes.index_contributions(weights, adjusted)
    assert {(r.ins_code, r.date): r.weight_share for r in found.collect()} == {
        ("a", DAY[0]): 1, ("a", DAY[1]): 1, ("a", DAY[2]): 0.75, ("b", DAY[2]): 0.25, ("a", DAY[3]): 0.5, ("b", DAY[3]): 0.5, ("a", DAY[4]): 1}
    # Periods take little room until they have a row for each month.
    stored = weights.limit(3)
    assert "BroadcastExchange" not in indexes.index_contributions(stored, adjusted)._jdf.queryExecution().executedPlan().toString()


def test_risk_looks_back_over_months_without_repeating_bars(spark):
    # closes of one share in three months; the second month goes on falling from the first one's top
    closes = [("1402-01-05", 10.0), ("1402-01-06", 20.0), ("1402-01-07", 16.0), ("1402-02-01", 18.0), ("1402-02-02", 5.0), ("1402-03-01", 4.0)]
    rows = [("a", day, jalali, close) for day, (jalali, close) in zip(DAY, closes)] + [("b", DAY[0], "1402-01-05", 1.0)]
    bars = _bars(spark, [(code, day, close) for code, day, _, close in rows]).drop("date_jalali").join(
        spark.createDataFrame([(day, jalali) for day, (jalali, _) in zip(DAY, closes)], "date date, date_jalali string"), "date")
    events = spark.createDataFrame([], "ins_code string, date date, close_price double, not_adjusted_close_price double")
    instruments = spark.createDataFrame([("a", "Ordinary"), ("b", "Block")], "ins_code string, trade_type string")
    levels = spark.createDataFrame([(day, 1.0) for day in DAY], "date date, value double")
    risk = equity_reports.instrument_risk(bars, events, instruments, levels, months=2)
    assert {(r.ins_code, r.month, r.n_returns, r.max_drawdown) for r in risk.collect()} == {
        ("a", "1402-01", 2, 1 - 16 / 20), ("a", "1402-02", 4, 1 - 5 / 20), ("a", "1402-03", 3, 1 - 4 / 18)}
    assert "Generate" not in risk._jdf.queryExecution().executedPlan().toString()


def test_a_priced_chain_has_the_values_of_the_whole_board(spark, sf):
    quotes, bond_quotes = S.read(spark, sf, "option_quotes"), S.read(spark, sf, "bond_quotes")
    bars = equities.daily_price_bars(S.read(spark, sf, "daily_prices"))
    ticker = quotes.select(F.min("ticker_ua")).first()[0]
    chain = pricing.priced_option_chain(quotes, bars, bond_quotes, [ticker, ticker, "unknown"])
    board = options.option_chain(pricing.priced_option_board(quotes, bars, bond_quotes), [ticker])
    rows = sorted(map(repr, chain.collect()))
    assert rows and rows == sorted(map(repr, board.collect()))


def test_futures_roll_without_a_jump(spark):
    # x delivers on day 7, y a month later at a higher price; both spellings of the name are one commodity
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    near, far = dt.date(2024, 1, 7), dt.date(2024, 2, 7)
    rows = [("زعفران", 1, near, day[0], 100.0), ("زعفران", 1, near, day[1], 110.0), ("زعفران", 1, near, day[2], 121.0),
            ("زعفران ", 2, far, day[1], 190.0), ("زعفران", 2, far, day[2], 200.0), ("زعفران", 2, far, day[3], None),
            ("زعفران", 2, far, day[4], 220.0), ("زعفران", 2, far, day[5], 242.0), ("other", 3, None, day[0], 5.0)]
    futures = spark.createDataFrame(rows, "contract_description string, contract_id long, delivery_date date, date date, "
                                          "today_settlement_price double")
    got = commodities.continuous_futures(futures, roll_days=4).orderBy("date").collect()
    assert [(r.commodity, r.date, r.contract_id, r.delivery_date, r.price) for r in got] == [
        ("زعفران", day[0], 1, near, 100.0), ("زعفران", day[1], 1, near, 110.0), ("زعفران", day[2], 1, near, 121.0),
        ("زعفران", day[4], 2, far, 220.0), ("زعفران", day[5], 2, far, 242.0)]
    assert [r.daily_return and round(r.daily_return, 9) for r in got] == [None, 0.1, 0.1, 0.1, 0.1]
    assert [round(r.continuous_price, 6) for r in got] == [round(242 / 1.1 ** n, 6) for n in (4, 3, 2, 1, 0)]
