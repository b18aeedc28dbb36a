"""Ready-made jobs: each reads the raw tables under a folder and returns one result.

Every job takes ``(spark, base)`` where ``base`` holds the raw tables as
``<base>/<table>.parquet``, reads them with declared schemas and returns a
lazy DataFrame over the whole input.  Parameters that a job needs (a list of
tickers, a producer, a date) are derived from the same tables with Spark, so
the work always grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sarraf.operators import bonds, commodities, equities, equity_reports, indexes, market_feeds, options, otc, pricing, register
from sarraf.plans import tables as plan_tables
from sarraf.plans.merged import MergedTable
from sarraf.sources import tables
from sarraf.streaming import jobs as streams


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read(spark, base, name)


def _bar_days(spark: SparkSession, base: str) -> DataFrame:
    """Instrument and date of all bars, copies included: enough to tell where there is a bar."""
    return equities.shape_bars(_read(spark, base, "daily_prices")).select("ins_code", "date")


def _bars(spark: SparkSession, base: str) -> DataFrame:
    return equities.daily_price_bars(_read(spark, base, "daily_prices"))


# ---------------------------------------------------------------- options and pricing

def priced_option_board(spark: SparkSession, base: str) -> DataFrame:
    return pricing.priced_option_board(_read(spark, base, "option_quotes"), _bars(spark, base),
                                       _read(spark, base, "bond_quotes"))


def priced_option_legs(spark: SparkSession, base: str) -> DataFrame:
    return pricing.priced_option_legs(_read(spark, base, "option_quotes"), _bars(spark, base),
                                      _read(spark, base, "bond_quotes"))


def priced_option_chain(spark: SparkSession, base: str) -> DataFrame:
    """Chains of every listed equity: the instrument list's tickers, dirty forms included, as the chosen set."""
    tickers = _read(spark, base, "instruments").select("ticker")
    return pricing.priced_option_chain(_read(spark, base, "option_quotes"), _bars(spark, base),
                                       _read(spark, base, "bond_quotes"), tickers)


def bsm_prices(spark: SparkSession, base: str) -> DataFrame:
    return pricing.bsm_prices(_read(spark, base, "option_quotes"), _bars(spark, base),
                              _read(spark, base, "bond_quotes"))


def option_greeks(spark: SparkSession, base: str) -> DataFrame:
    return pricing.option_greeks(_read(spark, base, "option_quotes"), _bars(spark, base),
                                 _read(spark, base, "bond_quotes"))


def implied_volatility(spark: SparkSession, base: str) -> DataFrame:
    return pricing.implied_volatility(_read(spark, base, "option_quotes"), _bars(spark, base),
                                      _read(spark, base, "bond_quotes"))


def realized_vs_implied(spark: SparkSession, base: str) -> DataFrame:
    return pricing.realized_vs_implied(_read(spark, base, "option_quotes"), _bars(spark, base),
                                       _read(spark, base, "bond_quotes"))


def option_surface(spark: SparkSession, base: str) -> DataFrame:
    return pricing.option_surface(_read(spark, base, "option_quotes"), _bars(spark, base),
                                  _read(spark, base, "bond_quotes"))


def historical_volatility(spark: SparkSession, base: str) -> DataFrame:
    return pricing.historical_volatility(_bars(spark, base))


def option_board(spark: SparkSession, base: str) -> DataFrame:
    return options.option_board(_read(spark, base, "option_quotes"))


def stacked_option_legs(spark: SparkSession, base: str) -> DataFrame:
    return options.stack_legs(options.option_board(_read(spark, base, "option_quotes")))


def option_chain(spark: SparkSession, base: str) -> DataFrame:
    """Chains of every listed equity, chosen by the instrument list's raw tickers."""
    tickers = _read(spark, base, "instruments").select("ticker")
    return options.option_chain(options.option_board(_read(spark, base, "option_quotes")), tickers)


def underlying_assets(spark: SparkSession, base: str) -> DataFrame:
    return options.underlying_assets(_read(spark, base, "option_quotes"))


def contract_terms(spark: SparkSession, base: str) -> DataFrame:
    return options.contract_terms(_read(spark, base, "option_quotes"))


def option_strategies(spark: SparkSession, base: str) -> DataFrame:
    return options.option_strategies(_read(spark, base, "option_quotes"))


def contract_history(spark: SparkSession, base: str) -> DataFrame:
    return options.contract_history(_read(spark, base, "option_quotes"), _bars(spark, base),
                                    bar_days=_bar_days(spark, base))


# ---------------------------------------------------------------- bonds

def zero_coupon_bonds(spark: SparkSession, base: str) -> DataFrame:
    return bonds.zero_coupon_bonds(_read(spark, base, "bond_quotes"))


def coupon_bonds(spark: SparkSession, base: str) -> DataFrame:
    return bonds.coupon_bonds(_read(spark, base, "bond_quotes"))


def risk_free_rate(spark: SparkSession, base: str) -> DataFrame:
    return bonds.risk_free_rate(bonds.zero_coupon_bonds(_read(spark, base, "bond_quotes")))


def treasury_yield_curve(spark: SparkSession, base: str) -> DataFrame:
    return bonds.treasury_yield_curve(bonds.zero_coupon_bonds(_read(spark, base, "bond_quotes")))


# ---------------------------------------------------------------- equities

def daily_price_bars(spark: SparkSession, base: str) -> DataFrame:
    return _bars(spark, base)


def named_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return equities.named_daily_bars(_bars(spark, base),
                                     equities.instrument_directory(_read(spark, base, "instruments")))


def instrument_directory(spark: SparkSession, base: str) -> DataFrame:
    return equities.instrument_directory(_read(spark, base, "instruments"))


def resolve_instruments(spark: SparkSession, base: str) -> DataFrame:
    """Resolve the underlying tickers quoted on the option boards against the instrument list."""
    keys = _read(spark, base, "option_quotes").select("ticker_ua")
    return equities.resolve_instruments(spark, keys, _read(spark, base, "instruments"), "Ordinary")


def ticker_universe(spark: SparkSession, base: str) -> DataFrame:
    return equities.ticker_universe(_read(spark, base, "instruments"), tse=True, ifb=True)


def intraday_trade_ticks(spark: SparkSession, base: str) -> DataFrame:
    return equities.intraday_trade_ticks(_read(spark, base, "intraday_trades"))


def market_caps(spark: SparkSession, base: str) -> DataFrame:
    return equities.market_caps(_bars(spark, base), _read(spark, base, "share_counts"))


def shareholder_history(spark: SparkSession, base: str) -> DataFrame:
    return equities.shareholder_history(_read(spark, base, "shareholders"), _bar_days(spark, base))


def client_type_flows(spark: SparkSession, base: str) -> DataFrame:
    return equities.client_type_flows(_read(spark, base, "client_flows"), _bar_days(spark, base))


def trading_calendar(spark: SparkSession, base: str) -> DataFrame:
    return equities.trading_calendar(_read(spark, base, "daily_prices"))


def normalize_instrument_text(spark: SparkSession, base: str) -> DataFrame:
    return equities.normalize_instrument_text(_read(spark, base, "instruments"))


def static_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return register.static_dimensions(_read(spark, base, "code_lists"), _read(spark, base, "instruments"))


def _adjustments(spark: SparkSession, base: str) -> DataFrame:
    return market_feeds.price_adjustments(_read(spark, base, "payloads"))


def adjusted_price_history(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.adjusted_price_history(_bars(spark, base), _adjustments(spark, base))


def industry_daily_report(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.industry_daily_report(_bars(spark, base), _adjustments(spark, base),
                                                _read(spark, base, "instruments"), _read(spark, base, "client_flows"))


def unusual_activity(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.unusual_activity(_bars(spark, base), _adjustments(spark, base), _read(spark, base, "instruments"),
                                           _read(spark, base, "client_flows"))


def instrument_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk of every share against the main index."""
    levels = indexes.index_history(_read(spark, base, "index_ticks"), indexes.MAIN_INDEX)
    return equity_reports.instrument_risk(_bars(spark, base), _adjustments(spark, base), _read(spark, base, "instruments"), levels)


def missing_downloads(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.missing_downloads(_bar_days(spark, base), _read(spark, base, "shareholders"),
                                            _read(spark, base, "client_flows"), _read(spark, base, "share_counts"))


def shareholder_changes(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.shareholder_changes(shareholder_history(spark, base))


def intraday_candles(spark: SparkSession, base: str) -> DataFrame:
    return equity_reports.intraday_candles(intraday_trade_ticks(spark, base))


# ---------------------------------------------------------------- commodities

def physical_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.physical_trades(_read(spark, base, "commodity_trades"))


def export_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.export_trades(_read(spark, base, "commodity_trades"))


def producer_products(spark: SparkSession, base: str) -> DataFrame:
    return commodities.producer_products(commodities.physical_trades(_read(spark, base, "commodity_trades")))


def export_producer_products(spark: SparkSession, base: str) -> DataFrame:
    return commodities.producer_products(commodities.export_trades(_read(spark, base, "commodity_trades")))


def producer_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trades of the physical market's busiest producer, all dates."""
    return commodities.busiest_producer_trades(commodities.physical_trades(_read(spark, base, "commodity_trades")))


def producer_export_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trades of the export hall's busiest producer, all dates."""
    return commodities.busiest_producer_trades(commodities.export_trades(_read(spark, base, "commodity_trades")))


def monthly_goods_prices(spark: SparkSession, base: str) -> DataFrame:
    return commodities.monthly_goods_prices(physical_trades(spark, base))


def futures_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.futures_trades(_read(spark, base, "contract_stats"))


def continuous_futures(spark: SparkSession, base: str) -> DataFrame:
    return commodities.continuous_futures(futures_trades(spark, base))


def commodity_option_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.commodity_option_trades(_read(spark, base, "contract_stats"))


def certificate_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.certificate_trades(_read(spark, base, "contract_stats"))


def salaf_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.salaf_trades(_read(spark, base, "contract_stats"))


def bullion_trades(spark: SparkSession, base: str) -> DataFrame:
    return commodities.bullion_trades(_read(spark, base, "contract_stats"), "gold_coin_cd")


def reconcile_trade_windows(spark: SparkSession, base: str) -> DataFrame:
    return commodities.reconcile_trade_windows(_read(spark, base, "payloads"))


# ---------------------------------------------------------------- indexes, feeds and register

def index_status(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_status(_read(spark, base, "index_ticks"))


def index_history(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_history(_read(spark, base, "index_ticks"))


def index_intraday(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_intraday(_read(spark, base, "index_ticks"))


def index_members(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_members(_read(spark, base, "index_weights"), _read(spark, base, "index_ticks"),
                                 _read(spark, base, "instruments"), _read(spark, base, "daily_prices"))


def index_member_history(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_member_history(_read(spark, base, "index_weights"), _read(spark, base, "index_ticks"),
                                        _bars(spark, base), _read(spark, base, "instruments"))


def index_contributions(spark: SparkSession, base: str) -> DataFrame:
    return indexes.index_contributions(_read(spark, base, "index_weights"), adjusted_price_history(spark, base))


def share_changes(spark: SparkSession, base: str) -> DataFrame:
    return market_feeds.share_changes(_read(spark, base, "payloads"))


def price_adjustments(spark: SparkSession, base: str) -> DataFrame:
    return market_feeds.price_adjustments(_read(spark, base, "payloads"))


def supervision_reasons(spark: SparkSession, base: str) -> DataFrame:
    return market_feeds.supervision_reasons(_read(spark, base, "payloads"))


def otc_index_history(spark: SparkSession, base: str) -> DataFrame:
    return market_feeds.otc_index_history(_read(spark, base, "payloads"))


def institutions(spark: SparkSession, base: str) -> DataFrame:
    return register.institutions(_read(spark, base, "payloads"))


def register_lookups(spark: SparkSession, base: str) -> DataFrame:
    return register.register_lookups(_read(spark, base, "code_lists"))


# ---------------------------------------------------------------- OTC grids

def html_grid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every landed grid page: each feed's pages with that feed's table suffix, in one parse."""
    return otc.html_grid_rows(_read(spark, base, "payloads"), otc.GRIDS)


def merge_grid_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages of every grid crawl merged up to its first empty or repeated page, all grid feeds in one parse."""
    return otc.merge_grid_pages(_read(spark, base, "payloads"), otc.GRIDS)


def standard_instruments(spark: SparkSession, base: str) -> DataFrame:
    return otc.standard_instruments(_read(spark, base, "payloads"))


def special_instruments(spark: SparkSession, base: str) -> DataFrame:
    return otc.special_instruments(_read(spark, base, "payloads"))


def instrument_catalog(spark: SparkSession, base: str) -> DataFrame:
    return otc.instrument_catalog(_read(spark, base, "payloads"))


def instrument_terms(spark: SparkSession, base: str) -> DataFrame:
    payloads = _read(spark, base, "payloads")
    return otc.instrument_terms(payloads, otc.instrument_catalog(payloads))


def payment_schedule(spark: SparkSession, base: str) -> DataFrame:
    return otc.payment_schedule(_read(spark, base, "payloads"))


def crowdfunding_platforms(spark: SparkSession, base: str) -> DataFrame:
    return otc.crowdfunding_platforms(_read(spark, base, "payloads"))


def crowdfunding_plans(spark: SparkSession, base: str) -> DataFrame:
    payloads = _read(spark, base, "payloads")
    return otc.crowdfunding_plans(payloads, otc.crowdfunding_platforms(payloads))


def sukuk_flows_by_side(spark: SparkSession, base: str) -> DataFrame:
    return otc.sukuk_flows_by_side(_read(spark, base, "payloads"))


def sukuk_flows_by_trade_type(spark: SparkSession, base: str) -> DataFrame:
    return otc.sukuk_flows_by_trade_type(_read(spark, base, "payloads"))


# ---------------------------------------------------------------- maintained tables and streams

def _folder(spark: SparkSession, name: str) -> str:
    return plan_tables.new_location(spark, name)


FETCH_ORDER = ["fetched_at", "batch_id"]
DAILY_BARS = MergedTable(["ins_code", "date"], FETCH_ORDER, ["date"])
CURRENT_BOARD = MergedTable(["instrument_code_c"], FETCH_ORDER)


def published_daily_price_bars(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Bars merged into a bars table partitioned by date, keyed by (ins_code, date), latest fetch wins.

    With the ``path`` of a table from an earlier run, the new rows merge into
    what it holds; without one, a new table begins.
    """
    path = path or _folder(spark, "daily_price_bars")
    rows = equities.shape_bars(_read(spark, base, "daily_prices"), keep=FETCH_ORDER)
    return DAILY_BARS.merge(rows, path).select(*equities.BAR_COLUMNS)


def published_adjusted_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted daily prices written as a table."""
    return plan_tables.publish(adjusted_price_history(spark, base), _folder(spark, "adjusted_price_history"))


def latest_option_board(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Current-board table: snapshot rows merged by pair code, latest fetch (then batch) wins; ``path`` as for bars."""
    rows = options.current_board_columns(_read(spark, base, "option_quotes"))
    return CURRENT_BOARD.merge(rows, path or _folder(spark, "latest_option_board"))


def published_option_board(spark: SparkSession, base: str) -> DataFrame:
    """The typed board written as a table partitioned by snapshot date."""
    return plan_tables.publish(option_board(spark, base), _folder(spark, "option_board"), ["snapshot_date"])


def published_priced_option_board(spark: SparkSession, base: str) -> DataFrame:
    """The priced board written as a table."""
    return plan_tables.publish(priced_option_board(spark, base), _folder(spark, "priced_option_board"))


def published_physical_trades(spark: SparkSession, base: str) -> DataFrame:
    """Typed physical trades written as a table partitioned by trade date."""
    return plan_tables.publish(physical_trades(spark, base), _folder(spark, "physical_trades"), ["date"])


def published_export_trades(spark: SparkSession, base: str) -> DataFrame:
    """Typed export trades written as a table."""
    return plan_tables.publish(export_trades(spark, base), _folder(spark, "export_trades"))


def _drain(spark: SparkSession, start, base: str, name: str) -> str:
    root = _folder(spark, name)
    query = start(spark, base, f"{root}/table", f"{root}/checkpoint")
    streams.run_to_end(query)
    return f"{root}/table"


def option_board_stream(spark: SparkSession, base: str) -> DataFrame:
    path = _drain(spark, streams.option_board_stream, base, "option_board_stream")
    return spark.read.parquet(path).select(*options.BOARD_COLUMNS)


def intraday_trades_stream(spark: SparkSession, base: str) -> DataFrame:
    path = _drain(spark, streams.intraday_trades_stream, base, "intraday_trades_stream")
    return streams.TRADES.read(spark, path).select(*equities.TICK_COLUMNS)


def index_status_stream(spark: SparkSession, base: str) -> DataFrame:
    path = _drain(spark, streams.index_status_stream, base, "index_status_stream")
    return streams.STATUS.read(spark, path).select(*indexes.STATUS_COLUMNS)


def landing_triage_stream(spark: SparkSession, base: str) -> DataFrame:
    root = _drain(spark, streams.landing_triage_stream, base, "landing_triage_stream")
    return streams.TRIAGE.read(spark, f"{root}/triage").select(*streams.TRIAGE_COLUMNS)
