"""Range rules of the commodity feeds and name parsing of option contracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sarraf.functions import jalali
from sarraf.operators import commodities, options
from sarraf.sources import tables as S


def test_start_after_end_gives_no_rows_with_the_full_schema(spark, sf):
    out = commodities.physical_trades(S.read(spark, sf, "commodity_trades"), start="1403/01/10", end="1403/01/01")
    assert out.columns == commodities.TRADE_COLUMNS and out.count() == 0


def test_bounds_are_inclusive_and_capped(spark, sf):
    trades = S.read(spark, sf, "commodity_trades")
    out = commodities.physical_trades(trades, start="1403/01/01", end="1500/01/01", as_of=dt.date(2024, 6, 1))
    dates = [r.date for r in out.select("date").distinct().collect()]
    assert dates and min(dates) >= jalali.py_to_gregorian(1403, 1, 1) and max(dates) <= dt.date(2024, 6, 1)


def test_only_active_moves_a_start_on_as_of_back_one_day(spark, sf):
    stats = S.read(spark, sf, "contract_stats")
    as_of = commodities.typed_stats(stats, "futures").filter("is_active = 1").agg(F.max("date")).first()[0]
    if as_of is None:
        pytest.skip("no active futures rows")
    y, m, d = jalali.py_from_gregorian(as_of)
    out = commodities.futures_trades(stats, only_active=True, start=f"{y}/{m}/{d}", as_of=as_of)
    got = {r.date for r in out.select("date").distinct().collect()}
    assert got <= {as_of, as_of - dt.timedelta(days=1)} and as_of in got


def test_unknown_bullion_type_raises(spark, sf):
    with pytest.raises(ValueError):
        commodities.bullion_trades(S.read(spark, sf, "contract_stats"), "platinum_cd")


def test_malformed_contract_names(spark, sf):
    quotes = S.read(spark, sf, "option_quotes").limit(1)
    # made-up contract names for the test
    names = ["اختیارخ ومهر-3000-1404/02/31", "اختیارف ومهر-abc-1404/07/31", "اختیارخ", "x-1-2"]
    rows = None
    for i, name in enumerate(names):
        one = quotes.withColumns({"name_c": F.lit(name), "instrument_code_c": F.lit(f"c{i}"),
                                  "instrument_code_p": F.lit(f"p{i}")})
        rows = one if rows is None else rows.unionByName(one)
    got = {r.instrument_code: r for r in options.contract_terms(rows, as_of=dt.date(2025, 5, 1)).collect()}
    assert (got["c0"].type, got["c0"].ua_ticker, got["c0"].strike_price) == ("Call", "ومهر", 3000)
    assert got["c0"].maturity_date == dt.date(2025, 5, 21) and got["c0"].days_to_maturity == 20
    assert got["c1"].type == "Put" and got["c1"].strike_price is None and got["c1"].maturity_date is None
    assert got["c2"].ua_ticker is None and got["c2"].strike_price is None and got["c2"].maturity_date is None
    assert got["c3"].ua_ticker is None and got["c3"].strike_price == 1 and got["c3"].maturity_date is None
