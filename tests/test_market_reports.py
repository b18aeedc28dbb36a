"""Risk, unusual days, download gaps and option strategies against plain versions over the raw tables."""

import math
import os
import statistics
from collections import defaultdict

import pytest

from sarraf import jobs
from sarraf.operators import indexes, options
from sarraf.sources import tables as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9))


def _same(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(_close(a, b) for a, b in zip(got[key], values)), (key, got[key], values)


@pytest.fixture(scope="module")
def shares(spark, base):
    """Adjusted bars of each Ordinary instrument by date, with its number of trades."""
    ordinary = {r.ins_code for r in S.read(spark, base, "instruments").filter("trade_type = 'Ordinary'").collect()}
    trades = {(r.ins_code, r.date): r.transaction_no for r in jobs.daily_price_bars(spark, base).collect()}
    bars = defaultdict(list)
    for r in jobs.adjusted_price_history(spark, base).orderBy("date").collect():
        if r.ins_code in ordinary and r.date:
            bars[r.ins_code].append((r, trades[r.ins_code, r.date]))
    return bars


def test_unusual_activity(spark, base, shares):
    flows = {(r.ins_code, r.date): r for r in jobs.client_type_flows(spark, base).collect()}
    want = {}
    for code, bars in shares.items():
        traded = [r for r, n in bars if n > 0]
        for i in range(30, len(traded)):
            usual = sum(r.volume for r in traded[i - 30:i]) / 30
            if usual > 0 and traded[i].volume >= 3 * usual:
                f = flows.get((code, traded[i].date))
                power = None
                if f and f.retail_buy_count and f.retail_sell_count and f.retail_sell_value:
                    power = f.retail_buy_value / f.retail_buy_count / (f.retail_sell_value / f.retail_sell_count)
                want[code, traded[i].date] = (usual, traded[i].volume / usual, traded[i].close_return,
                                              f and f.retail_buy_value - f.retail_sell_value, power)
    got = {(r.ins_code, r.date): tuple(r)[4:] for r in jobs.unusual_activity(spark, base).collect()}
    assert want
    _same(got, want)


def test_instrument_risk(spark, base, shares):
    level = {r.date: r.value for r in jobs.index_history(spark, base).collect()
             if r.index_code in {s.index_code for s in jobs.index_status(spark, base).collect() if s.index_name == indexes.MAIN_INDEX}}
    want = {}
    for code, bars in shares.items():
        rows = []
        for before, (r, _) in zip([None, *[b for b, _ in bars]], bars):
            a, b = level.get(before and before.date), level.get(r.date)
            year, month = map(int, r.date_jalali.split("-")[:2])
            rows.append((year * 12 + month - 1, r.close_return, b / a - 1 if a and b else None, r.close_price))
        for number in {r[0] for r in rows}:
            window = [r for r in rows if number - 12 < r[0] <= number]
            returns = [r[1] for r in window if r[1] is not None]
            both = [(r[1], r[2]) for r in window if r[1] is not None and r[2] is not None]
            deviation = statistics.stdev(returns) if len(returns) > 1 else None
            volatility = deviation and (deviation if deviation >= 1e-9 else 0) * math.sqrt(252)
            beta = correlation = None
            if len(both) > 1:
                x, y = zip(*both)
                cov, sx, sy = statistics.covariance(x, y), statistics.stdev(x), statistics.stdev(y)
                beta = cov / sy ** 2 if sy >= 1e-9 else None
                correlation = cov / sx / sy if min(sx, sy) >= 1e-9 else None
            top, fall = 0, 0.0
            for close in (r[3] for r in window if r[3] and r[3] > 0):
                top = max(top, close)
                fall = max(fall, 1 - close / top)
            want[code, f"{number // 12:04}-{number % 12 + 1:02}"] = (len(returns), volatility, beta, correlation, fall)
    got = {(r.ins_code, r.month): tuple(r)[2:] for r in jobs.instrument_risk(spark, base).collect()}
    assert any(v[2] for v in want.values())
    _same(got, want)


def test_missing_downloads(spark, base):
    days = defaultdict(list)
    for r in jobs.daily_price_bars(spark, base).select("ins_code", "date").orderBy("date").collect():
        days[r.ins_code].append(r.date)
    want = set()
    for feed, column in (("shareholders", "req_date"), ("client_flows", "rec_date"), ("share_counts", "d_even")):
        rows = S.read(spark, base, feed)
        rows = rows.filter("z_titad IS NOT NULL") if feed == "share_counts" else rows
        landed = defaultdict(set)
        for r in rows.select("ins_code", column).distinct().collect():
            landed[r[0]].add(r[1])
        for code in landed:
            run = []
            for date in [*days[code], None]:
                if date and int(f"{date:%Y%m%d}") not in landed[code]:
                    run.append(date)
                elif run:
                    want.add((feed, code, run[0], run[-1], len(run)))
                    run = []
    assert want and set(map(tuple, jobs.missing_downloads(spark, base).select(
        "feed", "ins_code", "from_date", "to_date", "n_days").collect())) == want


def test_strategies_of_a_small_board(spark):
    # made-up quotes: code, strike, bid and ask of the call, ask of the put
    quotes = [("c1", 100, 12.0, 13.0, 4.0), ("c2", 110, 6.0, 7.0, 9.0), ("c3", 120, 0.0, 2.0, None), ("c4", 90, None, 5.0, 1.0)]
    rows = [("b", code, "p" + code, "u", 105.0, strike, 20240601, 1000, 73, bid, ask, put) for code, strike, bid, ask, put in quotes]
    board = spark.createDataFrame(rows + rows[:1], "batch_id string, instrument_code_c string, instrument_code_p string, instrument_code_ua string, "
                                  "last_price_ua double, strike_price long, end_date int, contract_size long, days_to_maturity long, "
                                  "bid_price_c double, ask_price_c double, ask_price_p double")
    got = {tuple(r)[1:4]: tuple(r)[5:] for r in options.option_strategies(board).collect()}
    want = {
        ("covered_call", "c1", "u"): (93.0, 7.0, -93.0, 93.0, 7 / 93 * 5), ("covered_call", "c2", "u"): (99.0, 11.0, -99.0, 99.0, 11 / 99 * 5),
        ("conversion", "c1", "pc1"): (97.0, 3.0, 3.0, None, 3 / 97 * 5), ("conversion", "c2", "pc2"): (108.0, 2.0, 2.0, None, 2 / 108 * 5),
        ("call_spread", "c2", "c1"): (7.0, 3.0, -7.0, 107.0, 3 / 7 * 5), ("call_spread", "c2", "c4"): (-1.0, 21.0, 1.0, None, None),
        ("call_spread", "c1", "c4"): (-7.0, 17.0, 7.0, None, None)}
    _same(got, want)


def test_profits_are_the_extremes_over_final_prices(spark, base):
    quotes = {(r.batch_id, r.instrument_code_c): r for r in S.read(spark, base, "option_quotes").collect()}
    rows = jobs.option_strategies(spark, base).filter("strategy = 'call_spread'").limit(500).collect()
    for r in rows:
        low, high = quotes[r.batch_id, r.bought_code], quotes[r.batch_id, r.sold_code]
        profits = [max(x - low.strike_price, 0) - max(x - high.strike_price, 0) - low.ask_price_c + high.bid_price_c
                   for x in (0, low.strike_price, high.strike_price, 2 * high.strike_price)]
        assert _close(max(profits), r.best_profit) and _close(min(profits), r.worst_profit)
