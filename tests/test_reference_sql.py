"""Each query with reference SQL must give the same rows as DuckDB over the same raw tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from sarraf import jobs
from sarraf.operators import bonds, commodities, equities, equity_reports, indexes, market_feeds, options, pricing, register

TABLES = ["instruments", "daily_prices", "intraday_trades", "option_quotes", "bond_quotes", "commodity_trades",
          "contract_stats", "shareholders", "client_flows", "share_counts", "index_ticks", "index_weights", "payloads"]

#: The job of the same name gives what the constant <NAME>_SQL states.
REFERENCE = {name.removesuffix("_SQL").lower(): sql
             for module in (equities, equity_reports, bonds, commodities, indexes, options, pricing, market_feeds, register)
             for name, sql in vars(module).items() if name.endswith("_SQL") and not name.startswith("_")}


def _value(v):
    if isinstance(v, float):
        return float(f"{v + 0.0:.6g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, scale, name):
    base, con = scale
    got = getattr(jobs, name)(spark, base)
    expected = con.execute(REFERENCE[name])
    cols = [d[0] for d in expected.description]
    assert cols == got.columns
    want_raw, have_raw = expected.fetchall(), got.collect()
    assert len(have_raw) == len(want_raw)
    want = sorted(want_raw, key=lambda r: repr(tuple(_value(v) for v in r)))
    have = sorted(have_raw, key=lambda r: repr(tuple(_value(v) for v in r)))
    for h, w in zip(have, want):
        for a, b in zip(h, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (h, w)
            else:
                assert _value(a) == _value(b), (h, w)
