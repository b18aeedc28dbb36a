"""Equities: daily bars, instrument directory, trades, market caps, holders and flows.

All operators keep ``ins_code`` on every row and take part in every join by
it; a ticker given by a user is resolved to codes by a join, never by a
per-ticker request.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.rows import latest_per_key, time_of_day
from sarraf.functions.text import grid_text, letters_text, light_text, ticker_key

TRADE_TYPES = ("Ordinary", "Block", "Jobrani", "Omde")

BAR_COLUMNS = ["ins_code", "date", "date_jalali", "price_change", "min_price", "max_price",
               "yesterday_price", "first_price", "close_price", "last_price", "transaction_no",
               "volume", "value"]


def daily_price_bars(prices: DataFrame) -> DataFrame:
    """One bar per (ins_code, date) from overlapping collection batches.

    The row with the latest ``fetched_at`` wins, ties going to the greatest
    ``batch_id``, so a revised close in a later batch replaces the earlier
    one and merging batches in any order, or one twice, gives the same bars.
    Prices are neither adjusted nor cleaned: zero and null prices pass.
    """
    return shape_bars(latest_per_key(prices, ["ins_code", "d_even"], ["fetched_at", "batch_id"]))


def shape_bars(prices: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Project raw daily rows onto the bar columns; ``keep`` carries extra raw columns along."""
    date = jalali.yyyymmdd_to_date(F.col("d_even"))
    shaped = prices.select(
        *keep,
        "ins_code",
        date.alias("date"),
        F.col("price_change"),
        F.col("price_min").alias("min_price"),
        F.col("price_max").alias("max_price"),
        F.col("price_yesterday").alias("yesterday_price"),
        F.col("price_first").alias("first_price"),
        F.col("p_closing").alias("close_price"),
        F.col("p_dr_cot_val").alias("last_price"),
        F.col("z_tot_tran").alias("transaction_no"),
        F.col("q_tot_tran5j").alias("volume"),
        F.col("q_tot_cap").alias("value"),
    )
    return jalali.with_twins(shaped, {"date": "date_jalali"}, BAR_COLUMNS + list(keep))


def instrument_directory(instruments: DataFrame) -> DataFrame:
    """Codes with normalised tickers and names, for labelling and lookups."""
    return instruments.select(
        "ins_code",
        ticker_key(F.col("ticker")).alias("ticker"),
        ticker_key(F.col("name")).alias("name"),
        "market", "trade_type")


def named_daily_bars(bars: DataFrame, directory: DataFrame) -> DataFrame:
    """Bars labelled with the directory's current ticker and name (null for unknown codes)."""
    return bars.join(directory.select("ins_code", "ticker", "name"), "ins_code", "left") \
        .select(*BAR_COLUMNS, "ticker", "name")


def resolve_instruments(spark: SparkSession, keys: Iterable[str] | DataFrame, instruments: DataFrame,
                        trade_type: str = "Ordinary") -> DataFrame:
    """Instrument code of each search key by exact normalised ticker match.

    ``keys`` is a list of tickers or a one-column DataFrame of them.  Among
    instruments of the chosen trade type (unknown types mean Ordinary) the
    smallest code wins; a key with no match gets a null code.
    """
    chosen = trade_type if trade_type in TRADE_TYPES else "Ordinary"
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias("search_key"))
    else:
        key_df = spark.createDataFrame([(k,) for k in keys], "search_key string")
    key_df = key_df.distinct().withColumn("_key", ticker_key(F.col("search_key")))
    matches = (instruments.filter(F.col("trade_type") == chosen)
               .select(ticker_key(F.col("ticker")).alias("_key"), "ins_code")
               .groupBy("_key").agg(F.min("ins_code").alias("ins_code")))
    return (key_df.join(matches, "_key", "left")
            .select("search_key", F.lit(chosen).alias("trade_type"), "ins_code"))


def ticker_universe(instruments: DataFrame, tse: bool = True, ifb: bool = True) -> DataFrame:
    """Listed Ordinary instruments of the main market (TSE), the OTC market (IFB) or both."""
    markets = [m for m, on in (("TSE", tse), ("IFB", ifb)) if on]
    return (instruments.filter((F.col("trade_type") == "Ordinary") & F.col("market").isin(markets))
            .select("ins_code", ticker_key(F.col("ticker")).alias("ticker"),
                    ticker_key(F.col("name")).alias("name"), "market"))


def intraday_trade_ticks(trades: DataFrame) -> DataFrame:
    """Every trade of every instrument and day; the latest fetched copy of a trade wins.

    Grouping is by (instrument, day, trade number), so an instrument that
    holds a large share of all trades still spreads over many tasks.
    """
    latest = latest_per_key(trades, ["ins_code", "d_even", "n_tran"], ["fetched_at"])
    return shape_trade_ticks(latest)


TICK_COLUMNS = ["ins_code", "date", "date_jalali", "trade_no", "time", "trade_ts", "volume", "price", "canceled"]


def shape_trade_ticks(latest: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Project raw trades onto the tick columns; ``keep`` carries extra raw columns along."""
    dated = latest.select(
        *keep,
        "ins_code",
        "h_even",
        jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
        F.col("n_tran").alias("trade_no"),
        time_of_day(F.col("h_even")).alias("time"),
        F.col("q_tit_tran").alias("volume"),
        F.col("p_tran").alias("price"),
        (F.col("canceled") == 1).alias("canceled"),
    )
    # built from its parts, so no session time zone takes part
    hms = F.lpad(F.col("h_even").cast("string"), 6, "0")
    stamped = dated.withColumn("trade_ts", F.try_make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"),
        F.substring(hms, 1, 2).cast("int"), F.substring(hms, 3, 2).cast("int"),
        F.substring(hms, 5, 2).cast("decimal(8,6)")))
    return jalali.with_twins(stamped, {"date": "date_jalali"}, TICK_COLUMNS + list(keep))


def market_caps(bars: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Close times shares outstanding on the same day, as an exact decimal rounded to 2 places.

    A day without a share count gives null; counts are never carried forward.
    """
    shares = share_counts.select("ins_code", jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
                                 F.col("z_titad").alias("shares_no"))
    joined = bars.select("ins_code", "date", "date_jalali", "close_price") \
        .join(shares, ["ins_code", "date"], "left")
    product = F.col("close_price").cast("decimal(38,8)") * F.col("shares_no").cast("decimal(20,0)")
    return joined.select("ins_code", "date", "date_jalali", "close_price", "shares_no",
                         F.round(product, 2).cast("decimal(38,2)").alias("market_cap"))


def _trading_days(bars: DataFrame) -> DataFrame:
    """Days with a bar; ``bars`` may still hold copies, as only semi-joins read this."""
    return bars.select("ins_code", "date").filter(F.col("date").isNotNull())


def shareholder_history(holders: DataFrame, bars: DataFrame) -> DataFrame:
    """Major holders on each trading day; requests for non-trading days are dropped.

    The output date is the record's own date, which can be earlier than the
    requested day.  Repeated rows stay.
    """
    requested = holders.withColumn("request_date", jalali.yyyymmdd_to_date(F.col("req_date")))
    kept = requested.join(_trading_days(bars).withColumnRenamed("date", "request_date"),
                          ["ins_code", "request_date"], "left_semi")
    shaped = kept.select("ins_code", "request_date", jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
                         ticker_key(F.col("share_holder_name")).alias("name"),
                         F.col("number_of_shares").alias("shares_no"),
                         F.col("per_of_shares").alias("share_percentage"))
    return jalali.with_twins(shaped, {"date": "date_jalali"},
                             ["ins_code", "request_date", "date", "date_jalali", "name", "shares_no",
                              "share_percentage"])


# Wire side codes: ``_i_`` institutional, ``_n_`` retail.
CLIENT_SIDES = (("n", "retail"), ("i", "institutional"))


def shape_client_flows(flows: DataFrame) -> DataFrame:
    """Retail and institutional buy/sell volume, value and count per instrument and date."""
    measures = []
    for side in ("buy", "sell"):
        for code, label in CLIENT_SIDES:
            for kind in ("volume", "value", "count"):
                measures.append(F.col(f"{side}_{code}_{kind}").alias(f"{label}_{side}_{kind}"))
    return flows.select("ins_code", jalali.yyyymmdd_to_date(F.col("rec_date")).alias("date"), *measures)


def client_type_flows(flows: DataFrame, bars: DataFrame) -> DataFrame:
    """Flows of trading days, with the date in both calendars."""
    kept = shape_client_flows(flows).join(_trading_days(bars), ["ins_code", "date"], "left_semi")
    return jalali.with_twins(kept, {"date": "date_jalali"},
                             ["ins_code", "date", "date_jalali"] + [m for m in kept.columns[2:]])


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Trading days with Solar Hijri parts, ISO weekday and the number of instruments that traded."""
    daily = (prices.select(jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
                           F.when(F.col("z_tot_tran") > 0, F.col("ins_code")).alias("_traded"))
             .filter(F.col("date").isNotNull())
             .groupBy("date").agg(F.count_distinct("_traded").alias("n_instruments")))
    y, m, d = jalali.parts("date")
    return daily.select(
        "date",
        jalali.to_text("date").alias("jalali_date"),
        y.alias("jalali_year"), m.alias("jalali_month"), d.alias("jalali_day"),
        (F.weekday("date") + 1).alias("iso_weekday"),
        "n_instruments")


def normalize_instrument_text(instruments: DataFrame) -> DataFrame:
    """Tickers and names under the grid, light and letters profiles."""
    cols = []
    for field in ("ticker", "name"):
        c = F.col(field)
        cols += [grid_text(c).alias(f"{field}_grid"), light_text(c).alias(f"{field}_light"),
                 letters_text(c).alias(f"{field}_letters")]
    return instruments.select("ins_code", *cols)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

DAILY_PRICE_BARS_SQL = f"""
    WITH latest AS (
        SELECT * FROM daily_prices
        QUALIFY row_number() OVER (PARTITION BY ins_code, d_even ORDER BY fetched_at DESC, batch_id DESC) = 1)
    SELECT ins_code, {duck.yyyymmdd('d_even')} AS date, {duck.jalali_text(duck.yyyymmdd('d_even'))} AS date_jalali,
           price_change, price_min AS min_price, price_max AS max_price, price_yesterday AS yesterday_price,
           price_first AS first_price, p_closing AS close_price, p_dr_cot_val AS last_price,
           z_tot_tran AS transaction_no, q_tot_tran5j AS volume, q_tot_cap AS value
    FROM latest"""

NAMED_DAILY_BARS_SQL = f"""
    SELECT b.*, {duck.ticker_key('i.ticker')} AS ticker, {duck.ticker_key('i.name')} AS name
    FROM ({DAILY_PRICE_BARS_SQL}) b LEFT JOIN instruments i USING (ins_code)"""

INSTRUMENT_DIRECTORY_SQL = f"""
    SELECT ins_code, {duck.ticker_key('ticker')} AS ticker, {duck.ticker_key('name')} AS name, market, trade_type
    FROM instruments"""

TICKER_UNIVERSE_SQL = f"""
    SELECT ins_code, {duck.ticker_key('ticker')} AS ticker, {duck.ticker_key('name')} AS name, market
    FROM instruments WHERE trade_type = 'Ordinary' AND market IN ('TSE', 'IFB')"""

MARKET_CAPS_SQL = f"""
    SELECT b.ins_code, b.date, b.date_jalali, b.close_price, s.z_titad AS shares_no,
           CAST(round(CAST(b.close_price AS DECIMAL(38, 8)) * CAST(s.z_titad AS DECIMAL(38, 0)), 2)
                AS DECIMAL(38, 2)) AS market_cap
    FROM ({DAILY_PRICE_BARS_SQL}) b LEFT JOIN share_counts s
      ON s.ins_code = b.ins_code AND {duck.yyyymmdd('s.d_even')} = b.date"""

CLIENT_TYPE_FLOWS_SQL = f"""
    SELECT f.ins_code, {duck.yyyymmdd('f.rec_date')} AS date, {duck.jalali_text(duck.yyyymmdd('f.rec_date'))} AS date_jalali,
           buy_n_volume AS retail_buy_volume, buy_n_value AS retail_buy_value, buy_n_count AS retail_buy_count,
           buy_i_volume AS institutional_buy_volume, buy_i_value AS institutional_buy_value,
           buy_i_count AS institutional_buy_count, sell_n_volume AS retail_sell_volume,
           sell_n_value AS retail_sell_value, sell_n_count AS retail_sell_count,
           sell_i_volume AS institutional_sell_volume, sell_i_value AS institutional_sell_value,
           sell_i_count AS institutional_sell_count
    FROM client_flows f
    WHERE EXISTS (SELECT 1 FROM ({DAILY_PRICE_BARS_SQL}) b
                  WHERE b.ins_code = f.ins_code AND b.date = {duck.yyyymmdd('f.rec_date')})"""

SHAREHOLDER_HISTORY_SQL = f"""
    SELECT s.ins_code, {duck.yyyymmdd('s.req_date')} AS request_date, {duck.yyyymmdd('s.d_even')} AS date,
           {duck.jalali_text(duck.yyyymmdd('s.d_even'))} AS date_jalali,
           {duck.ticker_key('s.share_holder_name')} AS name, s.number_of_shares AS shares_no,
           s.per_of_shares AS share_percentage
    FROM shareholders s
    WHERE EXISTS (SELECT 1 FROM ({DAILY_PRICE_BARS_SQL}) b
                  WHERE b.ins_code = s.ins_code AND b.date = {duck.yyyymmdd('s.req_date')})"""

TRADING_CALENDAR_SQL = f"""
    WITH days AS (
        SELECT {duck.yyyymmdd('d_even')} AS date,
               count(DISTINCT CASE WHEN z_tot_tran > 0 THEN ins_code END) AS n_instruments
        FROM daily_prices GROUP BY 1)
    SELECT date, {duck.jalali_text('date')} AS jalali_date,
           CAST(split_part({duck.jalali_text('date')}, '-', 1) AS INTEGER) AS jalali_year,
           CAST(split_part({duck.jalali_text('date')}, '-', 2) AS INTEGER) AS jalali_month,
           CAST(split_part({duck.jalali_text('date')}, '-', 3) AS INTEGER) AS jalali_day,
           isodow(date) AS iso_weekday, n_instruments
    FROM days WHERE date IS NOT NULL"""

RESOLVE_INSTRUMENTS_SQL = f"""
    WITH keys AS (SELECT DISTINCT ticker_ua AS search_key FROM option_quotes),
         matches AS (SELECT {duck.ticker_key('ticker')} AS k, min(ins_code) AS ins_code FROM instruments
                     WHERE trade_type = 'Ordinary' GROUP BY 1)
    SELECT search_key, 'Ordinary' AS trade_type, m.ins_code
    FROM keys LEFT JOIN matches m ON m.k = {duck.ticker_key('search_key')}"""

INTRADAY_TRADE_TICKS_SQL = f"""
    WITH latest AS (
        SELECT * FROM intraday_trades
        QUALIFY row_number() OVER (PARTITION BY ins_code, d_even, n_tran ORDER BY fetched_at DESC) = 1)
    SELECT ins_code, {duck.yyyymmdd('d_even')} AS date, {duck.jalali_text(duck.yyyymmdd('d_even'))} AS date_jalali,
           n_tran AS trade_no,
           substr(lpad(CAST(h_even AS VARCHAR), 6, '0'), 1, 2) || ':' ||
           substr(lpad(CAST(h_even AS VARCHAR), 6, '0'), 3, 2) || ':' ||
           substr(lpad(CAST(h_even AS VARCHAR), 6, '0'), 5, 2) AS time,
           CAST(try_strptime(CAST(d_even AS VARCHAR) || lpad(CAST(h_even AS VARCHAR), 6, '0'),
                             '%Y%m%d%H%M%S') AS TIMESTAMP) AS trade_ts,
           q_tit_tran AS volume, p_tran AS price, canceled = 1 AS canceled
    FROM latest"""
