"""Equity option boards: typed snapshots, long layout, chains, underlyings, contract terms.

A market-watch snapshot lands as one row per call/put pair in the feed's 42
positional fields.  The board keeps one row per (batch_id, call code); the
long layout stacks the two legs with one scan and no shuffle, and pairing the
legs back on (batch_id, pair_code) gives the board again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.rows import latest_per_key
from sarraf.functions.text import ticker_key
from sarraf.functions.text import py_ticker_key
from sarraf.operators import equities

# Instrument page prefix of the market-data site; a code appended gives the page.
DEFAULT_BASE_URL = "https://tsetmc.ir/instInfo/"

LEG_FIELDS = ["ticker", "name", "instrument_code", "status", "volume", "quantity", "value",
              "notional_value", "open_positions", "close_price", "last_price", "yesterday_price",
              "bid_price", "bid_volume", "ask_price", "ask_volume", "url"]
SHARED_FIELDS = ["contract_size", "strike_price", "days_to_maturity", "begin_date", "end_date",
                 "begin_date_jalali", "end_date_jalali", "ticker_ua", "instrument_code_ua",
                 "close_price_ua", "last_price_ua", "yesterday_price_ua", "url_ua"]
BOARD_COLUMNS = (["batch_id", "snapshot_date", "market"] + [f"{f}_c" for f in LEG_FIELDS]
                 + SHARED_FIELDS + [f"{f}_p" for f in LEG_FIELDS])
LEG_COLUMNS = (["batch_id", "snapshot_date", "market", "pair_code", "type"] + LEG_FIELDS + SHARED_FIELDS)

MARKETS = ("TSE", "IFB")


def moneyness(spot: Column, strike: Column, call: bool) -> Column:
    """ITM/OTM from the underlying's last price against the strike; anything else, null included, ATM."""
    above, below = ("ITM", "OTM") if call else ("OTM", "ITM")
    return F.when(spot > strike, above).when(spot < strike, below).otherwise("ATM")


def select_market(quotes: DataFrame, market: str = "all") -> DataFrame:
    return quotes.filter(F.col("market") == market) if market in MARKETS else quotes


def option_board(quotes: DataFrame, market: str = "all", base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Typed board: one row per (batch_id, instrument_code_c), dates decoded with Jalali twins.

    ``market`` is TSE or IFB to keep one market, anything else for all.
    Repeated snapshot rows are copies and give one pair.
    """
    rows = select_market(quotes, market).dropDuplicates(["batch_id", "instrument_code_c"])
    return shape_board(rows, base_url)


def shape_board(rows: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Project raw snapshot rows onto the board columns (no de-duplication)."""
    begin = jalali.yyyymmdd_to_date(F.col("begin_date"))
    end = jalali.yyyymmdd_to_date(F.col("end_date"))
    spot, strike = F.col("last_price_ua"), F.col("strike_price")
    derived = {
        "snapshot_date": F.col("fetched_at").cast("date"),
        "status_c": moneyness(spot, strike, call=True),
        "status_p": moneyness(spot, strike, call=False),
        "url_c": F.concat(F.lit(base_url), F.col("instrument_code_c")),
        "url_p": F.concat(F.lit(base_url), F.col("instrument_code_p")),
        "url_ua": F.concat(F.lit(base_url), F.col("instrument_code_ua")),
        "begin_date": begin,
        "end_date": end,
    }
    first = [c for c in BOARD_COLUMNS if c not in ("begin_date_jalali", "end_date_jalali")]
    shaped = rows.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in first])
    return jalali.with_twins(shaped, {"begin_date": "begin_date_jalali", "end_date": "end_date_jalali"},
                             BOARD_COLUMNS)


def stack_legs(board: DataFrame) -> DataFrame:
    """Long layout: a Call row from the ``_c`` fields and a Put row from the ``_p`` fields.

    One projection and one generator over the board; ``pair_code`` is the
    call's code on both rows.
    """
    def leg(suffix: str, kind: str) -> Column:
        return F.struct(F.lit(kind).alias("type"),
                        *[F.col(f"{f}_{suffix}").alias(f) for f in LEG_FIELDS])

    stacked = board.select("batch_id", "snapshot_date", "market",
                           F.col("instrument_code_c").alias("pair_code"), *SHARED_FIELDS,
                           F.inline(F.array(leg("c", "Call"), leg("p", "Put"))))
    return stacked.select(*LEG_COLUMNS)


def pair_legs(legs: DataFrame, leg_fields: list[str] = LEG_FIELDS,
              shared: list[str] | None = None) -> DataFrame:
    """Wide layout again: join Call and Put rows on (batch_id, pair_code)."""
    shared = shared if shared is not None else ["snapshot_date", "market"] + SHARED_FIELDS
    calls = legs.filter(F.col("type") == "Call").select(
        "batch_id", "pair_code", *shared, *[F.col(f).alias(f"{f}_c") for f in leg_fields])
    puts = legs.filter(F.col("type") == "Put").select(
        "batch_id", "pair_code", *[F.col(f).alias(f"{f}_p") for f in leg_fields])
    return calls.join(puts, ["batch_id", "pair_code"], "inner").drop("pair_code")


def option_chain(board: DataFrame, tickers: Iterable[str] | DataFrame) -> DataFrame:
    """Pairs whose underlying ticker equals one of ``tickers`` after both are normalised.

    ``tickers`` is a list or a one-column DataFrame; a DataFrame becomes a
    left-semi join, so repeated tickers never repeat rows.
    """
    key = ticker_key(F.col("ticker_ua"))
    if isinstance(tickers, DataFrame):
        wanted = tickers.select(ticker_key(F.col(tickers.columns[0])).alias("_key")).distinct()
        return (board.withColumn("_key", key).join(wanted, "_key", "left_semi").drop("_key"))
    keys = sorted({k for k in (py_ticker_key(t) for t in tickers) if k is not None})
    return board.filter(key.isin(keys))


def underlying_assets(quotes: DataFrame, market: str = "all", base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Distinct underlyings quoted on each snapshot with their prices and links.

    An underlying quoted at two prices in one snapshot appears twice.
    """
    rows = select_market(quotes, market).select(
        "batch_id", F.col("fetched_at").cast("date").alias("snapshot_date"),
        F.col("ticker_ua").alias("ticker"), F.col("instrument_code_ua").alias("instrument_code"),
        F.col("close_price_ua").alias("close_price"), F.col("last_price_ua").alias("last_price"),
        F.col("yesterday_price_ua").alias("yesterday_price"),
        F.concat(F.lit(base_url), F.col("instrument_code_ua")).alias("url"))
    return rows.distinct()


def _legs_of_quotes(quotes: DataFrame) -> DataFrame:
    """(code, name, ticker, last prices, snapshot keys) of both legs of every quote row."""
    def leg(suffix: str) -> Column:
        return F.struct(F.col(f"instrument_code_{suffix}").alias("instrument_code"),
                        F.col(f"name_{suffix}").alias("name"),
                        F.col(f"ticker_{suffix}").alias("ticker"),
                        F.col(f"last_price_{suffix}").alias("last_price"))

    return quotes.select("batch_id", "fetched_at", "instrument_code_ua", "last_price_ua",
                         F.inline(F.array(leg("c"), leg("p"))))


def latest_legs(quotes: DataFrame) -> DataFrame:
    """Every leg code with the fields of its latest snapshot (latest fetched_at, then batch_id)."""
    return latest_per_key(_legs_of_quotes(quotes), ["instrument_code"], ["fetched_at", "batch_id"])


def contract_terms(quotes: DataFrame, as_of=None) -> DataFrame:
    """Terms read from each contract's name ``<kind> <underlying>-<strike>-<yyyy/mm/dd>``.

    ``as_of`` (a date) defaults to the latest snapshot date and fixes
    ``days_to_maturity``.  Missing or malformed pieces give nulls.
    """
    legs = latest_legs(quotes)
    cap = (F.lit(as_of).cast("date") if as_of is not None
           else quotes.agg(F.max(F.col("fetched_at").cast("date"))).scalar())
    pieces = F.split(F.col("name"), "-")
    head = F.split(F.try_element_at(pieces, F.lit(1)), " ")
    kind = F.try_element_at(head, F.lit(1))
    maturity_parts = F.split(F.try_element_at(pieces, F.lit(3)), "/")
    y, m, d = (F.try_element_at(maturity_parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    legs = legs.withColumns({"_y": y, "_m": m, "_d": d})
    shaped = legs.select(
        "instrument_code", "batch_id", "ticker", "name",
        ticker_key(F.try_element_at(head, F.lit(2))).alias("ua_ticker"),
        F.try_element_at(pieces, F.lit(2)).try_cast("long").alias("strike_price"),
        jalali.to_gregorian("_y", "_m", "_d").alias("maturity_date"),
        # a call's kind word ends in Khah (U+062E), a put's in Feh
        F.when(kind.isNotNull(), F.when(kind.endswith("\u062e"), "Call").otherwise("Put")).alias("type"),
        "last_price", "last_price_ua")
    dated = shaped.withColumn("days_to_maturity", F.datediff(F.col("maturity_date"), cap))
    return jalali.with_twins(dated, {"maturity_date": "maturity_date_jalali"}, [
        "instrument_code", "batch_id", "ticker", "name", "ua_ticker", "strike_price", "maturity_date",
        "maturity_date_jalali", "days_to_maturity", "type", "last_price", "last_price_ua"])


def contract_history(quotes: DataFrame, bars: DataFrame, start=None, end=None,
                     bar_days: DataFrame | None = None) -> DataFrame:
    """Daily bars of each contract (role option) and of its underlying (role underlying).

    A contract whose own or underlying history is empty gives no rows.  Each
    date bound is optional and inclusive.  A widely-optioned underlying's bars
    repeat once per contract, which is the size of the answer itself; they are
    joined year by year, so no task makes all of them.  ``bar_days`` has the
    ins_code and date of all bars, copies allowed, if that is cheaper to read
    than ``bars``.
    """
    legs = latest_legs(quotes).select(F.col("instrument_code").alias("contract_code"),
                                      F.col("instrument_code_ua").alias("ua_code"))
    year = F.coalesce(F.year("date"), F.lit(0)).alias("year")
    years = (bars if bar_days is None else bar_days).select("ins_code", year).distinct()
    with_bars = years.select("ins_code").distinct()
    legs = (legs.join(with_bars.withColumnRenamed("ins_code", "contract_code"), "contract_code", "left_semi")
            .join(with_bars.withColumnRenamed("ins_code", "ua_code"), "ua_code", "left_semi"))
    roles = legs.select("contract_code", F.inline(F.array(
        F.struct(F.lit("option").alias("role"), F.col("contract_code").alias("ins_code")),
        F.struct(F.lit("underlying").alias("role"), F.col("ua_code").alias("ins_code")))))
    window = bars
    if start is not None:
        window = window.filter(F.col("date") >= F.lit(start))
    if end is not None:
        window = window.filter(F.col("date") <= F.lit(end))
    return roles.join(years, "ins_code").join(window.withColumn("year", year), ["ins_code", "year"]).select(
        "contract_code", "role", "ins_code", "date", "date_jalali",
        F.col("transaction_no").alias("trade_count"), "volume", "value", "min_price", "max_price",
        "first_price", "last_price", "close_price")


LATEST_BOARD_COLUMNS = ["instrument_code_c", "instrument_code_p", "batch_id", "fetched_at", "snapshot_date",
                        "ticker_c", "ticker_p", "instrument_code_ua", "strike_price", "end_date",
                        "days_to_maturity", "last_price_c", "last_price_p", "last_price_ua",
                        "open_positions_c", "open_positions_p"]


def current_board_columns(quotes: DataFrame) -> DataFrame:
    """Snapshot rows projected onto the current-board columns (not yet reduced to one per pair)."""
    return quotes.select(
        *[F.col(c) for c in LATEST_BOARD_COLUMNS if c not in ("snapshot_date", "end_date")],
        F.col("fetched_at").cast("date").alias("snapshot_date"),
        jalali.yyyymmdd_to_date(F.col("end_date")).alias("end_date")).select(*LATEST_BOARD_COLUMNS)


def latest_board_rows(quotes: DataFrame) -> DataFrame:
    """Current board: per pair code, its row with the latest fetched_at (ties: greatest batch_id)."""
    return latest_per_key(current_board_columns(quotes), ["instrument_code_c"], ["fetched_at", "batch_id"])


# ---------------------------------------------------------------- strategies

STRATEGY_COLUMNS = ["batch_id", "strategy", "sold_code", "bought_code", "instrument_code_ua", "cost", "best_profit",
                    "worst_profit", "break_even", "yearly_return"]


def option_strategies(quotes: DataFrame) -> DataFrame:
    """Covered calls, conversions and call spreads of every board snapshot, at prices that could be traded.

    What is bought costs its ask price and what is sold brings its bid price,
    for one unit of the underlying and without fees.  A covered call pays like
    a call spread whose lower strike is 0.  ``yearly_return`` sets the best
    profit against the cost.
    """
    pairs = quotes.filter("days_to_maturity > 0").dropDuplicates(["batch_id", "instrument_code_c"])
    chain = ["batch_id", "instrument_code_ua", "end_date", "contract_size"]
    sold = pairs.filter("bid_price_c > 0").select(*chain, F.col("instrument_code_c").alias("sold_code"), F.col("strike_price").alias("high"),
                                                  F.col("bid_price_c").alias("received"), "days_to_maturity", "last_price_ua",
                                                  "instrument_code_p", "ask_price_p")
    zero, underlying = F.lit(0).cast("long"), F.col("last_price_ua") - F.col("received")
    covered = sold.filter("last_price_ua > 0").select("*", F.lit("covered_call").alias("strategy"), zero.alias("low"),
                                                      F.col("instrument_code_ua").alias("bought_code"), underlying.alias("cost"))
    conversion = sold.filter("last_price_ua > 0 AND ask_price_p > 0").select(
        "*", F.lit("conversion").alias("strategy"), F.lit(None).cast("long").alias("low"), F.col("instrument_code_p").alias("bought_code"),
        (underlying + F.col("ask_price_p")).alias("cost"))
    bought = pairs.filter("ask_price_c > 0").select(*chain, F.col("instrument_code_c").alias("bought_code"), F.col("strike_price").alias("low"),
                                                    F.col("ask_price_c").alias("paid"))
    # Every two strikes of a chain make a spread, and each is a row of the result.
    spread = sold.join(bought, chain).filter("low < high").withColumns(
        {"strategy": F.lit("call_spread"), "cost": F.col("paid") - F.col("received")})
    legs = covered.unionByName(conversion).unionByName(spread.drop("paid"))
    cost, width = F.col("cost"), F.col("high") - F.coalesce("low", zero)
    # The profit rises from -cost at the lower strike to its best at the higher one; a conversion's is the same everywhere.
    crossed = F.col("low").isNotNull() & (cost < width) & ((cost > 0) | ((cost == 0) & (F.col("low") == 0)))
    best = width - cost
    return legs.select("*", best.alias("best_profit"), F.when(F.col("low").isNull(), best).otherwise(-cost).alias("worst_profit"),
                       F.when(crossed, F.col("low") + cost).alias("break_even"),
                       F.when(cost > 0, best / cost * 365 / F.col("days_to_maturity")).alias("yearly_return")).select(*STRATEGY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests


def _status_sql(call: bool) -> str:
    above, below = ("ITM", "OTM") if call else ("OTM", "ITM")
    return (f"CASE WHEN last_price_ua > strike_price THEN '{above}' "
            f"WHEN last_price_ua < strike_price THEN '{below}' ELSE 'ATM' END")


_DERIVED_SQL = {
    "snapshot_date": "CAST(fetched_at AS DATE)",
    "status_c": _status_sql(True), "status_p": _status_sql(False),
    "url_c": f"'{DEFAULT_BASE_URL}' || instrument_code_c", "url_p": f"'{DEFAULT_BASE_URL}' || instrument_code_p",
    "url_ua": f"'{DEFAULT_BASE_URL}' || instrument_code_ua",
    "begin_date": duck.yyyymmdd("begin_date"), "end_date": duck.yyyymmdd("end_date"),
    "begin_date_jalali": duck.jalali_text(duck.yyyymmdd("begin_date")),
    "end_date_jalali": duck.jalali_text(duck.yyyymmdd("end_date")),
}

OPTION_BOARD_SQL = "SELECT " + ", ".join(f"{_DERIVED_SQL[c]} AS {c}" if c in _DERIVED_SQL else c for c in BOARD_COLUMNS) + """
    FROM option_quotes QUALIFY row_number() OVER (PARTITION BY batch_id, instrument_code_c) = 1"""


def _leg_sql(suffix: str, kind: str) -> str:
    fields = ", ".join(f"{f}_{suffix} AS {f}" for f in LEG_FIELDS)
    return (f"SELECT batch_id, snapshot_date, market, instrument_code_c AS pair_code, '{kind}' AS type, "
            f"{fields}, {', '.join(SHARED_FIELDS)} FROM board")


STACKED_OPTION_LEGS_SQL = f"WITH board AS ({OPTION_BOARD_SQL}) {_leg_sql('c', 'Call')} UNION ALL {_leg_sql('p', 'Put')}"

UNDERLYING_ASSETS_SQL = f"""
    SELECT DISTINCT batch_id, CAST(fetched_at AS DATE) AS snapshot_date, ticker_ua AS ticker,
           instrument_code_ua AS instrument_code, close_price_ua AS close_price, last_price_ua AS last_price,
           yesterday_price_ua AS yesterday_price, '{DEFAULT_BASE_URL}' || instrument_code_ua AS url
    FROM option_quotes"""

_LATEST_LEGS_SQL = """
    WITH legs AS (
        SELECT batch_id, fetched_at, instrument_code_ua, last_price_ua, instrument_code_c AS instrument_code,
               name_c AS name, ticker_c AS ticker, last_price_c AS last_price FROM option_quotes
        UNION ALL
        SELECT batch_id, fetched_at, instrument_code_ua, last_price_ua, instrument_code_p, name_p, ticker_p,
               last_price_p FROM option_quotes)
    SELECT * FROM legs
    QUALIFY row_number() OVER (PARTITION BY instrument_code ORDER BY fetched_at DESC, batch_id DESC) = 1"""

_NAME_HEAD_SQL = "string_split(string_split(name, '-')[1], ' ')"
_NAME_DATE_SQL = "string_split(string_split(name, '-')[3], '/')"
_MATURITY_SQL = duck.jalali_date(*(f"TRY_CAST({_NAME_DATE_SQL}[{i}] AS INTEGER)" for i in (1, 2, 3)))

CONTRACT_TERMS_SQL = f"""
    WITH latest AS ({_LATEST_LEGS_SQL}), parsed AS (
        SELECT *, {_NAME_HEAD_SQL}[1] AS kind, {_MATURITY_SQL} AS maturity_date FROM latest)
    SELECT instrument_code, batch_id, ticker, name, {duck.ticker_key(f'{_NAME_HEAD_SQL}[2]')} AS ua_ticker,
           TRY_CAST(string_split(name, '-')[2] AS BIGINT) AS strike_price, maturity_date,
           {duck.jalali_text('maturity_date')} AS maturity_date_jalali,
           CAST(maturity_date - (SELECT max(CAST(fetched_at AS DATE)) FROM option_quotes) AS INTEGER)
               AS days_to_maturity,
           CASE WHEN kind IS NULL THEN NULL WHEN suffix(kind, 'خ') THEN 'Call' ELSE 'Put' END AS type,
           last_price, last_price_ua
    FROM parsed"""

CONTRACT_HISTORY_SQL = f"""
    WITH latest AS ({_LATEST_LEGS_SQL}), bars AS ({equities.DAILY_PRICE_BARS_SQL}),
    coded AS (SELECT DISTINCT ins_code FROM bars),
    kept AS (
        SELECT instrument_code AS contract_code, instrument_code_ua AS ua_code FROM latest
        WHERE instrument_code IN (SELECT ins_code FROM coded) AND instrument_code_ua IN (SELECT ins_code FROM coded)),
    roles AS (
        SELECT contract_code, 'option' AS role, contract_code AS ins_code FROM kept
        UNION ALL SELECT contract_code, 'underlying', ua_code FROM kept)
    SELECT r.contract_code, r.role, r.ins_code, b.date, b.date_jalali, b.transaction_no AS trade_count,
           b.volume, b.value, b.min_price, b.max_price, b.first_price, b.last_price, b.close_price
    FROM roles r JOIN bars b ON b.ins_code = r.ins_code"""

OPTION_CHAIN_SQL = f"""
    SELECT * FROM ({OPTION_BOARD_SQL})
    WHERE {duck.ticker_key('ticker_ua')} IN (SELECT {duck.ticker_key('ticker')} FROM instruments)"""

LATEST_OPTION_BOARD_SQL = f"""
    SELECT {', '.join(c if c not in ('snapshot_date', 'end_date') else
                      ('CAST(fetched_at AS DATE) AS snapshot_date' if c == 'snapshot_date'
                       else duck.yyyymmdd('end_date') + ' AS end_date') for c in LATEST_BOARD_COLUMNS)}
    FROM option_quotes
    QUALIFY row_number() OVER (PARTITION BY instrument_code_c ORDER BY fetched_at DESC, batch_id DESC) = 1"""
