"""Commodity exchange: physical and export trade reports, contract statistics, producers.

Trade reports and contract statistics land repeatedly from overlapping
download windows, so every operator keeps one row per report or per
(contract, day), once the date range has thinned them out.  Date ranges are given in the Jalali calendar and applied as
inclusive filters on typed dates, after each feed's earliest accepted date
(its floor) and the ``as_of`` cap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.text import ticker_key
from sarraf.sources.payloads import is_json, record_list

# Earliest Jalali date each feed accepts.
FLOORS = {
    "physical": "1385-01-01",
    "export": "1387-12-01",
    "futures": "1387-01-01",
    "options": "1395-01-01",
    "cd": "1394-03-01",
    "salaf": "1393-05-01",
    "bullion": "1401-12-01",
}
# Bullion certificate kinds and their contract codes.
BULLION_CODES = {"gold_coin_cd": "CD1GOC0001", "gold_bar_cd": "CD1GOB0001", "silver_bar_cd": "CD1SIB0001"}
# Suffix that export-hall goods names carry (" - export").
EXPORT_MARKER = " - صادراتی"

TRADE_COLUMNS = [
    "report_id", "goods_name", "symbol", "producer_name", "contract_type", "min_price", "close_price",
    "max_price", "supply_volume", "supply_base_price", "supply_min_price", "demand", "demand_max_price",
    "contract_size", "transaction_value", "date", "date_jalali", "delivery_date", "delivery_date_jalali",
    "warehouse", "supplier", "settlement_date", "broker", "supply_type", "buy_type", "currency", "unit",
    "exchange_hall", "packet_type", "settlement"]

STAT_COLUMNS = [
    "contract_id", "contract_code", "contract_description", "date", "date_jalali", "delivery_date",
    "delivery_date_jalali", "trades_volume", "trades_value", "first_price", "last_price", "min_price",
    "max_price", "open_interest", "change_open_interest", "active_customers", "active_brokers", "c_buy",
    "c_sell", "retail_buy_volume", "retail_sell_volume", "institutional_buy_volume",
    "institutional_sell_volume", "retail_buy_value", "retail_sell_value", "institutional_buy_value",
    "institutional_sell_value", "last_settlement_price", "today_settlement_price"]

# Dates and the columns that give them in the Jalali calendar.
TWINS = {"date": "date_jalali", "delivery_date": "delivery_date_jalali"}

# Wire flow fields: ``haghighi`` natural persons (retail), ``hoghooghi`` legal persons (institutional).
FLOW_RENAMES = {
    f"{kind}_{wire}_{side}": f"{label}_{side}_{'volume' if kind == 'vol' else 'value'}"
    for kind in ("vol", "val") for wire, label in (("haghighi", "retail"), ("hoghooghi", "institutional"))
    for side in ("buy", "sell")}


def _as_date(value) -> dt.date | None:
    """A bound given as a date, or as Jalali text such as ``1402/01/15``."""
    if value is None or isinstance(value, dt.date):
        return value
    return jalali.py_parse(value)


def _in_range(df: DataFrame, start, end, feed: str, as_of, end_before_as_of: bool = False,
              only_active: bool = False) -> DataFrame:
    """Rows whose ``date`` lies in the inclusive range resolved from Jalali ``start``/``end``.

    A missing or too-early start becomes the feed's floor; a missing end
    becomes ``as_of`` (the day before it when ``end_before_as_of``) and a
    later end is capped at ``as_of``.  With ``only_active``, a start equal to
    ``as_of`` moves one day earlier.  ``as_of`` defaults to the latest date in
    ``df``, computed inside the same plan as a scalar subquery.  A start after
    the end gives no rows; bad bounds raise ``ValueError``.
    """
    floor = _as_date(FLOORS[feed])
    lo = _as_date(start)
    hi = _as_date(end)
    lo = floor if lo is None or lo < floor else lo
    cap = F.lit(as_of) if as_of is not None else df.agg(F.max("date")).scalar()
    if hi is None:
        hi_col = F.date_sub(cap, 1) if end_before_as_of else cap
    else:
        hi_col = F.least(F.lit(hi), cap)
    lo_col = F.lit(lo)
    if only_active:
        lo_col = F.when(F.lit(lo) == cap, F.lit(lo - dt.timedelta(days=1))).otherwise(F.lit(lo))
    return df.filter(F.col("date").between(lo_col, hi_col))


# ---------------------------------------------------------------- trade reports

def typed_trades(trades: DataFrame, feed: str) -> DataFrame:
    """Rows of ``feed`` (physical or export) with typed dates; copies stay."""
    rows = trades.filter(F.col("feed") == feed).drop("feed")
    if feed == "export":
        rows = rows.withColumn("goods_name", F.replace(F.col("goods_name"), F.lit(EXPORT_MARKER), F.lit("")))
    return rows.withColumns({"date": jalali.parse_text("trade_date"),
                             "delivery_date": jalali.parse_text("delivery_date")}).drop("trade_date")


def _reports(trades: DataFrame, feed: str, start, end, as_of) -> DataFrame:
    """Reports in the range, each once, dates in both calendars."""
    rows = _in_range(typed_trades(trades, feed), start, end, feed, as_of).dropDuplicates(["report_id"])
    return jalali.with_twins(rows, TWINS, TRADE_COLUMNS)


def physical_trades(trades: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Physical-market trade reports inside the Jalali range [start, end] (floor 1385-01-01)."""
    return _reports(trades, "physical", start, end, as_of)


def export_trades(trades: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Export-hall trade reports with the export marker removed from goods names (floor 1387-12-01)."""
    return _reports(trades, "export", start, end, as_of)


def producer_products(trades: DataFrame) -> DataFrame:
    """Sorted distinct goods per non-null producer.

    Distinct (producer, goods) pairs are formed first with map-side
    combining, so a producer holding a large share of reports contributes only
    its distinct goods to the final grouping.
    """
    pairs = (trades.filter(F.col("producer_name").isNotNull())
             .select(F.col("producer_name").alias("producer"), "goods_name").distinct())
    return pairs.groupBy("producer").agg(F.array_sort(F.collect_list("goods_name")).alias("products"))


def producer_trades(trades: DataFrame, producer: str, start=None, end=None) -> DataFrame:
    """Trades of one producer by exact name; each bound optional, inclusive, applied on its own."""
    rows = trades.filter(F.col("producer_name") == F.lit(producer))
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(_as_date(end)))
    return rows


def busiest_producer_trades(trades: DataFrame) -> DataFrame:
    """Trades of the producer with the most reports (ties by name), chosen inside the plan."""
    top = (trades.filter(F.col("producer_name").isNotNull()).groupBy("producer_name").count()
           .orderBy(F.desc("count"), "producer_name").limit(1).select("producer_name"))
    return trades.join(top, "producer_name", "left_semi").select(*trades.columns)


PRICE_GROUP = ["goods_name", "contract_type", "unit", "currency"]


def monthly_goods_prices(trades: DataFrame) -> DataFrame:
    """Per good, contract type, unit, currency and Jalali month: mean price, its change, premium and demand.

    ``trades`` are typed reports (see ``physical_trades``).  Prices are
    weighted by traded volume over the reports that have a price and a volume.
    """
    volume, priced = F.col("contract_size"), F.col("close_price").isNotNull() & (F.col("contract_size") > 0)
    monthly = (trades.withColumns({"goods_name": ticker_key(F.col("goods_name")), "month": F.left("date_jalali", F.lit(7))})
               .filter("goods_name IS NOT NULL").groupBy(*PRICE_GROUP, "month")
               .agg(F.count("*").alias("n_reports"), F.sum("supply_volume").alias("supply_volume"),
                    F.sum("demand").alias("demand"), F.sum(volume).alias("volume"),
                    F.sum(F.when(priced, volume)).alias("_weight"),
                    F.sum(F.when(priced, volume * F.col("close_price"))).alias("_paid"),
                    F.sum(F.when(priced, volume * F.col("supply_base_price"))).alias("_base")))
    number = F.left("month", F.lit(4)).cast("int") * 12 + F.right("month", F.lit(2)).cast("int")
    by_month = Window.partitionBy(*PRICE_GROUP).orderBy("_number")
    monthly = monthly.withColumns({"_number": number, "mean_price": F.col("_paid") / F.col("_weight")})
    before = F.when(F.lag("_number").over(by_month) == F.col("_number") - 1, F.lag("mean_price").over(by_month))
    return monthly.select(
        *PRICE_GROUP, "month", "n_reports", "supply_volume", "demand", "volume", "mean_price",
        (F.try_divide("_paid", "_base") - 1).alias("base_premium"),
        (F.try_divide(F.col("mean_price"), before) - 1).alias("price_change"),
        F.try_divide("demand", "supply_volume").alias("demand_ratio"))


# ---------------------------------------------------------------- contract statistics

def typed_stats(stats: DataFrame, feed: str) -> DataFrame:
    """Rows of ``feed`` with typed dates and retail/institutional flows; copies stay."""
    rows = stats.filter(F.col("feed") == feed).withColumnsRenamed(FLOW_RENAMES)
    return rows.withColumns({
        "date": jalali.parse_text("dt"),
        "delivery_date": jalali.parse_text("delivery_date"),
        "g_date": F.try_to_date(F.col("dt_en"), "yyyy-MM-dd"),
        "create_date": F.coalesce(F.try_to_timestamp(F.col("create_date_time")).cast("date"),
                                  F.try_to_date(F.substring("create_date_time", 1, 10), "yyyy-MM-dd")),
        "is_active_flag": F.col("is_active") == 1,
    })


def _stats_job(stats: DataFrame, feed: str, extra: list[str], start, end, as_of, only_active=False,
               end_before_as_of=False) -> DataFrame:
    rows = _in_range(typed_stats(stats, feed), start, end, feed, as_of, end_before_as_of=end_before_as_of,
                     only_active=only_active).dropDuplicates(["contract_id", "dt"])
    if only_active:
        rows = rows.filter(F.col("is_active") == 1)
    rows = rows.withColumn("is_active", F.col("is_active_flag"))
    return jalali.with_twins(rows, TWINS, [*STAT_COLUMNS, *extra])


def futures_trades(stats: DataFrame, only_active: bool = False, start=None, end=None, as_of=None) -> DataFrame:
    return _stats_job(stats, "futures", [], start, end, as_of, only_active=only_active)


def continuous_futures(futures: DataFrame, roll_days: int = 5) -> DataFrame:
    """One unbroken price series for each commodity, rolled to the next contract ``roll_days`` before delivery.

    ``futures`` is the output of ``futures_trades``.  A day's front contract
    is the one with the earliest delivery still far enough away, among those
    listed by then.  Returns compare a contract with itself, so rolling makes
    no jump, and earlier prices are scaled to join the latest one.
    """
    rows = futures.withColumn("commodity", ticker_key(F.col("contract_description"))).filter("date IS NOT NULL")
    delivery = F.max_by("delivery_date", "date")
    contracts = rows.groupBy("commodity", "contract_id").agg(F.min("date").alias("first"), delivery.alias("delivery_date"))
    # A commodity has some dozens of contracts.
    listed = contracts.groupBy("commodity").agg(F.array_sort(F.collect_list(F.struct("delivery_date", "contract_id", "first"))).alias("listed"))
    front = F.get(F.filter("listed", lambda c: (c["first"] <= F.col("date")) & (c["delivery_date"] >= F.date_add("date", roll_days))), F.lit(0))
    prices = rows.filter("today_settlement_price > 0").select("commodity", "date", "contract_id", F.col("today_settlement_price").alias("price"))
    series = (prices.join(listed, "commodity").withColumn("front", front).filter(F.col("front.contract_id") == F.col("contract_id"))
              .select("commodity", "date", "contract_id", "front.delivery_date", "price"))
    by_date = Window.partitionBy("commodity").orderBy("date")
    earlier = prices.select("commodity", "contract_id", F.col("date").alias("before"), F.col("price").alias("price_before"))
    series = series.withColumn("before", F.lag("date").over(by_date)).join(earlier, ["commodity", "contract_id", "before"], "left")
    series = series.withColumn("daily_return", F.col("price") / F.col("price_before") - 1)
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    growth = F.coalesce(F.product(1 + F.coalesce("daily_return", F.lit(0.0))).over(later), F.lit(1.0))
    last = F.last("price").over(by_date.rowsBetween(0, Window.unboundedFollowing))
    return series.select("commodity", "date", "contract_id", "delivery_date", "price", "daily_return",
                         (last / growth).alias("continuous_price"))


def commodity_option_trades(stats: DataFrame, option_type: str = "All", only_active: bool = False,
                            start=None, end=None, as_of=None) -> DataFrame:
    """Option statistics; ``option_type`` Call, Put or All, matched without regard to case.

    A missing end defaults to the day before ``as_of``.
    """
    out = _stats_job(stats, "options", ["option_type", "is_active", "g_date", "create_date"], start, end, as_of,
                     only_active=only_active, end_before_as_of=True)
    if option_type.lower() in ("call", "put"):
        out = out.filter(F.lower(F.col("option_type")) == option_type.lower())
    return out


def certificate_trades(stats: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    return _stats_job(stats, "cd", ["g_date"], start, end, as_of)


def salaf_trades(stats: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    return _stats_job(stats, "salaf", ["g_date"], start, end, as_of)


def bullion_trades(stats: DataFrame, contract_type: str, start=None, end=None, as_of=None) -> DataFrame:
    """Gold coin, gold bar or silver bar certificates; an unknown ``contract_type`` raises ValueError."""
    if contract_type not in BULLION_CODES:
        raise ValueError(f"contract_type must be one of {sorted(BULLION_CODES)}, not {contract_type!r}")
    chosen = stats.filter(F.col("contract_code") == BULLION_CODES[contract_type])
    return _stats_job(chosen, "bullion", ["g_date"], start, end, as_of)


# ---------------------------------------------------------------- download windows

def _is_list_payload() -> F.Column:
    return (F.col("status") == 200) & is_json(F.col("body")) & record_list(F.col("body"), "d").isNotNull()


def reconcile_trade_windows(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Days of the physical-trade feed inside a bad window and inside no good window of the same batch.

    A window is good when its status is 200 and its body's ``d`` is a list,
    or JSON text of a list.  Windows span ``params['from']`` to
    ``params['to']`` (Jalali, inclusive); an unreadable bound makes a window
    bad and covering no days.  With ``strict`` a non-empty result raises.
    """
    windows = (payloads.filter(F.col("feed") == "physical_window")
               .select("batch_id", F.col("params").getItem("from").alias("_from"),
                       F.col("params").getItem("to").alias("_to"),
                       F.coalesce(_is_list_payload(), F.lit(False)).alias("good"))
               .withColumns({"lo": jalali.parse_text("_from"), "hi": jalali.parse_text("_to")}))
    days = (windows.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
            .select("batch_id", "good", F.explode(F.sequence("lo", "hi")).alias("date")))
    covered = days.filter("good").select("batch_id", "date").distinct()
    gaps = (days.filter(~F.col("good")).groupBy("batch_id", "date").agg(F.count("*").alias("n_bad_windows"))
            .join(covered, ["batch_id", "date"], "left_anti"))
    out = jalali.with_twins(gaps, {"date": "date_jalali"}, ["batch_id", "date", "date_jalali", "n_bad_windows"])
    if strict:
        first = out.limit(1).collect()
        if first:
            raise RuntimeError(f"physical-trade days not covered by any good window, e.g. {first[0].asDict()}")
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests


def _floor_sql(feed: str) -> str:
    return f"DATE '{jalali.py_to_gregorian(*map(int, FLOORS[feed].split('-')))}'"


def _trades_sql(feed: str) -> str:
    name = f"replace(goods_name, '{EXPORT_MARKER}', '')" if feed == "export" else "goods_name"
    typed = f"""
        SELECT report_id, {name} AS goods_name, {duck.parse_jalali('trade_date')} AS date,
               {duck.parse_jalali('delivery_date')} AS delivery_date_, * EXCLUDE (report_id, goods_name, delivery_date)
        FROM commodity_trades WHERE feed = '{feed}'
        QUALIFY row_number() OVER (PARTITION BY report_id) = 1"""
    return f"""
        WITH typed AS ({typed})
        SELECT report_id, goods_name, symbol, producer_name, contract_type, min_price, close_price, max_price,
               supply_volume, supply_base_price, supply_min_price, demand, demand_max_price, contract_size,
               transaction_value, date, {duck.jalali_text('date')} AS date_jalali, delivery_date_ AS delivery_date,
               {duck.jalali_text('delivery_date_')} AS delivery_date_jalali, warehouse, supplier, settlement_date,
               broker, supply_type, buy_type, currency, unit, exchange_hall, packet_type, settlement
        FROM typed
        WHERE date BETWEEN {_floor_sql(feed)} AND (SELECT max(date) FROM typed)"""


def _stats_sql(feed: str, extra: str, end_shift: str = "", code: str | None = None) -> str:
    flows = ", ".join(f"{wire} AS {name}" for wire, name in FLOW_RENAMES.items())
    where = f"feed = '{feed}'" + (f" AND contract_code = '{code}'" if code else "")
    return f"""
        WITH typed AS (
            SELECT *, {duck.parse_jalali('dt')} AS date, {duck.parse_jalali('delivery_date')} AS delivery,
                   {flows}
            FROM contract_stats WHERE {where}
            QUALIFY row_number() OVER (PARTITION BY contract_id, dt) = 1)
        SELECT contract_id, contract_code, contract_description, date, {duck.jalali_text('date')} AS date_jalali,
               delivery AS delivery_date, {duck.jalali_text('delivery')} AS delivery_date_jalali,
               trades_volume, trades_value, first_price, last_price, min_price, max_price, open_interest,
               change_open_interest, active_customers, active_brokers, c_buy, c_sell, retail_buy_volume,
               retail_sell_volume, institutional_buy_volume, institutional_sell_volume, retail_buy_value,
               retail_sell_value, institutional_buy_value, institutional_sell_value, last_settlement_price,
               today_settlement_price {extra}
        FROM typed WHERE date BETWEEN {_floor_sql(feed)} AND (SELECT max(date) FROM typed){end_shift}"""


_G_DATE_SQL = ", CAST(try_strptime(dt_en, '%Y-%m-%d') AS DATE) AS g_date"

_PRODUCTS_SQL = """
    SELECT producer_name AS producer, list_sort(list(DISTINCT goods_name) FILTER (goods_name IS NOT NULL)) AS products
    FROM ({}) WHERE producer_name IS NOT NULL GROUP BY 1"""

MONTHLY_GOODS_PRICES_SQL = f"""
    WITH monthly AS (
        SELECT {duck.ticker_key('goods_name')} AS goods_name, contract_type, unit, currency, date_jalali[:7] AS month,
               count(*) AS n_reports, sum(supply_volume) AS supply_volume, sum(demand) AS demand,
               sum(contract_size) AS volume,
               sum(contract_size * close_price) FILTER (contract_size > 0)
                   / sum(contract_size) FILTER (contract_size > 0 AND close_price IS NOT NULL) AS mean_price,
               sum(contract_size * supply_base_price) FILTER (contract_size > 0 AND close_price IS NOT NULL)
                   / sum(contract_size) FILTER (contract_size > 0 AND close_price IS NOT NULL) AS base_price,
               CAST(date_jalali[:4] AS INTEGER) * 12 + CAST(date_jalali[6:7] AS INTEGER) AS month_no
        FROM ({_trades_sql("physical")}) WHERE goods_name IS NOT NULL GROUP BY ALL)
    SELECT m.goods_name, m.contract_type, m.unit, m.currency, m.month, m.n_reports, m.supply_volume, m.demand, m.volume,
           m.mean_price, m.mean_price / nullif(m.base_price, 0) - 1 AS base_premium,
           m.mean_price / nullif(b.mean_price, 0) - 1 AS price_change, m.demand / nullif(m.supply_volume, 0) AS demand_ratio
    FROM monthly m LEFT JOIN monthly b
      ON b.goods_name = m.goods_name AND b.contract_type IS NOT DISTINCT FROM m.contract_type
     AND b.unit IS NOT DISTINCT FROM m.unit AND b.currency IS NOT DISTINCT FROM m.currency AND b.month_no = m.month_no - 1"""

PHYSICAL_TRADES_SQL = _trades_sql("physical")
EXPORT_TRADES_SQL = _trades_sql("export")
PRODUCER_PRODUCTS_SQL = _PRODUCTS_SQL.format(_trades_sql("physical"))
EXPORT_PRODUCER_PRODUCTS_SQL = _PRODUCTS_SQL.format(_trades_sql("export"))
FUTURES_TRADES_SQL = _stats_sql("futures", "")

COMMODITY_OPTION_TRADES_SQL = _stats_sql(
    "options", ", option_type, is_active = 1 AS is_active" + _G_DATE_SQL
    + ", CAST(CAST(create_date_time AS TIMESTAMP) AS DATE) AS create_date", " - INTERVAL 1 DAY")

CERTIFICATE_TRADES_SQL = _stats_sql("cd", _G_DATE_SQL)
SALAF_TRADES_SQL = _stats_sql("salaf", _G_DATE_SQL)
BULLION_TRADES_SQL = _stats_sql("bullion", _G_DATE_SQL, code=BULLION_CODES["gold_coin_cd"])

CONTINUOUS_FUTURES_SQL = f"""
    WITH rows AS (SELECT *, {duck.ticker_key("contract_description")} AS commodity FROM ({FUTURES_TRADES_SQL})),
    contracts AS (SELECT commodity, contract_id, min(date) AS first, arg_max(delivery_date, date) AS delivery FROM rows GROUP BY 1, 2),
    days AS (SELECT DISTINCT commodity, date FROM rows),
    front AS (
        SELECT d.commodity, d.date, c.contract_id, c.delivery
        FROM days d JOIN contracts c ON c.commodity = d.commodity AND c.first <= d.date AND c.delivery >= d.date + 5
        QUALIFY row_number() OVER (PARTITION BY d.commodity, d.date ORDER BY c.delivery, c.contract_id) = 1),
    series AS (
        SELECT f.*, r.today_settlement_price AS price, lag(f.date) OVER (PARTITION BY f.commodity ORDER BY f.date) AS before
        FROM front f JOIN rows r ON r.contract_id = f.contract_id AND r.date = f.date AND r.today_settlement_price > 0),
    returns AS (
        SELECT s.*, s.price / b.today_settlement_price - 1 AS daily_return
        FROM series s LEFT JOIN rows b ON b.contract_id = s.contract_id AND b.date = s.before AND b.today_settlement_price > 0)
    SELECT commodity, date, contract_id, delivery AS delivery_date, price, daily_return,
           last(price) OVER (PARTITION BY commodity ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           / coalesce(product(1 + coalesce(daily_return, 0)) OVER (
               PARTITION BY commodity ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS continuous_price
    FROM returns"""
