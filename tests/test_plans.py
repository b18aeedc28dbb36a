"""Plan shape: Python only where it must run, pruned scans, no single-partition windows."""

import pytest

from sarraf import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
NATIVE_ONLY = ["daily_price_bars", "historical_volatility", "intraday_trade_ticks", "market_caps",
               "risk_free_rate", "physical_trades", "producer_products", "futures_trades", "index_history",
               "contract_history", "trading_calendar", "otc_index_history", "reconcile_trade_windows"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_ONLY)
def test_native_queries_have_no_python_nodes(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_pricing_uses_one_vectorised_python_step(spark, sf):
    plan = _plan(jobs.priced_option_board(spark, sf))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_history_reads_only_needed_columns(spark, sf):
    df = jobs.historical_volatility(spark, sf)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "daily_prices" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "p_closing" in text and "q_tot_cap" not in text and "price_first" not in text


def test_windows_are_partitioned(spark, sf):
    for name in ("priced_option_board", "intraday_trade_ticks", "instrument_catalog", "merge_grid_pages"):
        lines = _plan(getattr(jobs, name)(spark, sf)).splitlines()
        for line, below in zip(lines, lines[1:]):
            # Only a total over everything may meet in one task: a row from each task, added up before.
            assert "Exchange SinglePartition" not in line or "Aggregate(keys=[], functions=[partial_" in below, (name, below)


@pytest.mark.parametrize("name", ["priced_option_board", "priced_option_legs", "bsm_prices", "implied_volatility", "option_surface"])
def test_priced_queries_join_by_equality(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
