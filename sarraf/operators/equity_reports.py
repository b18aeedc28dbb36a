"""Reports on equities: adjusted prices, intraday candles, moves of major holders, the day by industry."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.operators import equities, market_feeds

ADJUSTED_PRICES = ["first_price", "min_price", "max_price", "close_price", "last_price"]
ADJUSTED_COLUMNS = ["ins_code", "date", "date_jalali", *ADJUSTED_PRICES, "volume", "adjustment_factor", "close_return"]
#: Returns within this distance of zero count neither as up nor as down.
FLAT_RETURN = 1e-9


# ---------------------------------------------------------------- adjusted prices

def adjusted_bars(bars: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Bars with prices made continuous over capital increases and dividends; adds the factor and the return.

    Each event scales all earlier prices of its instrument by adjusted over
    unadjusted close.  Events without an instrument, a date or two positive
    prices change nothing, and repeated records are one event.  Bars and
    events go through one window by instrument, so there is no range join.
    """
    events = (adjustments.filter("ins_code IS NOT NULL AND date IS NOT NULL AND close_price > 0 "
                                 "AND not_adjusted_close_price > 0")
              .select("ins_code", "date", "close_price", "not_adjusted_close_price").distinct()
              .select("ins_code", "date", (F.col("close_price") / F.col("not_adjusted_close_price")).alias("_factor")))
    # Bars without a valid date have no place in the order and stay apart.
    instrument = Window.partitionBy("ins_code", F.isnull("date"))
    # From the latest day back, and of one day the bar first: only later events stand before a bar.
    later = instrument.orderBy(F.desc("date"), F.desc("_is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = (bars.withColumn("_is_bar", F.lit(True)).unionByName(events, allowMissingColumns=True)
                .withColumn("adjustment_factor", F.coalesce(F.product("_factor").over(later), F.lit(1.0))).filter("_is_bar").drop("_is_bar", "_factor")
                .withColumns({p: F.col(p) * F.col("adjustment_factor") for p in ADJUSTED_PRICES}))
    before = F.lag("close_price").over(instrument.orderBy("date"))
    change = F.when((F.col("close_price") > 0) & (before > 0) & F.col("date").isNotNull(), F.col("close_price") / before - 1)
    return adjusted.withColumn("close_return", change)


def adjusted_price_history(bars: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Continuous daily prices of every instrument, with returns that do not jump on event days."""
    return adjusted_bars(bars, adjustments).select(*ADJUSTED_COLUMNS)


# ---------------------------------------------------------------- the day by industry

def industry_daily_report(bars: DataFrame, adjustments: DataFrame, instruments: DataFrame, flows: DataFrame) -> DataFrame:
    """Per day and industry: traded Ordinary instruments, risers and fallers, turnover and retail money flow.

    ``retail_buyer_power`` is the average retail buyer's value over the
    average retail seller's.
    """
    ordinary = instruments.filter("trade_type = 'Ordinary'").select("ins_code", "industry_code")
    counted = F.col("retail_buy_count").isNotNull() & F.col("retail_sell_count").isNotNull()
    sides = [f"retail_{side}_{kind}" for side in ("buy", "sell") for kind in ("value", "count")]
    by_instrument = equities.shape_client_flows(flows).groupBy("ins_code", "date").agg(
        F.sum(F.col("retail_buy_value") - F.col("retail_sell_value")).alias("net"),
        *[F.sum(F.when(counted, F.col(c))).alias(c) for c in sides])
    traded = (adjusted_bars(bars, adjustments).filter("transaction_no > 0").join(ordinary, "ins_code")
              .join(by_instrument, ["ins_code", "date"], "left"))
    report = traded.groupBy("date", "industry_code").agg(
        F.count("*").alias("n_traded"),
        F.count_if(F.col("close_return") > FLAT_RETURN).alias("n_up"),
        F.count_if(F.col("close_return") < -FLAT_RETURN).alias("n_down"),
        F.avg("close_return").alias("mean_return"),
        F.sum("value").alias("value"),
        F.sum("net").alias("retail_net_value"),
        *[F.sum(c).alias(c) for c in sides])
    buyer, seller = (F.try_divide(F.col(f"retail_{side}_value"), F.col(f"retail_{side}_count")) for side in ("buy", "sell"))
    report = report.withColumn("retail_buyer_power", F.try_divide(buyer, seller))
    return jalali.with_twins(report, {"date": "date_jalali"}, [
        "date", "date_jalali", "industry_code", "n_traded", "n_up", "n_down", "mean_return", "value", "retail_net_value",
        "retail_buyer_power"])


# ---------------------------------------------------------------- unusual days

def unusual_activity(bars: DataFrame, adjustments: DataFrame, instruments: DataFrame, flows: DataFrame, days: int = 30,
                     factor: float = 3) -> DataFrame:
    """Days on which an Ordinary share traded at least ``factor`` times its mean volume of the ``days`` traded days before.

    Adds the day's return and what retail investors did.  Later bars never
    change a row, except through price adjustments.
    """
    ordinary = equities.instrument_directory(instruments).filter("trade_type = 'Ordinary'").select("ins_code", "ticker")
    before = Window.partitionBy("ins_code").orderBy("date").rowsBetween(-days, -1)
    traded = (adjusted_bars(bars, adjustments).filter("transaction_no > 0 AND date IS NOT NULL").select("ins_code", "date", "volume", "close_return")
              .withColumns({"usual_volume": F.avg("volume").over(before), "_n": F.count("*").over(before)}))
    unusual = traded.filter((F.col("_n") == days) & (F.col("usual_volume") > 0) & (F.col("volume") >= factor * F.col("usual_volume")))
    retail = equities.shape_client_flows(flows).dropDuplicates(["ins_code", "date"]).select(
        "ins_code", "date", (F.col("retail_buy_value") - F.col("retail_sell_value")).alias("retail_net_value"),
        F.try_divide(F.try_divide("retail_buy_value", "retail_buy_count"), F.try_divide("retail_sell_value", "retail_sell_count"))
        .alias("retail_buyer_power"))
    return unusual.join(ordinary, "ins_code").join(retail, ["ins_code", "date"], "left").select(
        "ins_code", "date", "ticker", "volume", "usual_volume", (F.col("volume") / F.col("usual_volume")).alias("volume_ratio"),
        "close_return", "retail_net_value", "retail_buyer_power")


# ---------------------------------------------------------------- risk

TRADING_DAYS = 252
#: Deviations below this are rounding and count as zero.
NO_DEVIATION = 1e-9


def instrument_risk(bars: DataFrame, adjustments: DataFrame, instruments: DataFrame, index_levels: DataFrame, months: int = 12) -> DataFrame:
    """Each month's volatility, beta, correlation and worst fall of every Ordinary share over the last ``months`` months.

    ``index_levels`` is the daily history of one index.  The index's return is
    taken between the share's own trading days.
    """
    ordinary = instruments.filter("trade_type = 'Ordinary'").select("ins_code")
    year, month = (F.substring("date_jalali", *at).cast("int") for at in ((1, 4), (6, 2)))
    # Other instruments' bars are left out before any shuffle.
    dated = (adjusted_bars(bars.join(ordinary, "ins_code", "left_semi"), adjustments).filter("date IS NOT NULL").join(ordinary, "ins_code")
             .join(index_levels.select("date", F.col("value").alias("_level")), "date", "left")
             .select("ins_code", "date", "close_price", "close_return", "_level", (year * 12 + month - 1).alias("month_no")))
    before = F.lag("_level").over(Window.partitionBy("ins_code").orderBy("date"))
    both = F.col("close_return").isNotNull() & F.col("market_return").isNotNull()
    dated = dated.withColumn("market_return", F.try_divide(F.col("_level"), before) - 1)
    # The bars of a month share their window, which is worked out once for all of them.
    past = Window.partitionBy("ins_code").orderBy("month_no").rangeBetween(1 - months, 0)
    own, market = F.when(both, F.col("close_return")), F.when(both, F.col("market_return"))
    measures = {"n_returns": F.count("close_return"), "_deviation": F.stddev_samp("close_return"), "_covariance": F.covar_samp(own, market),
                "_own": F.stddev_samp(own), "_market": F.stddev_samp(market)}
    closes = F.array_sort(F.collect_list(F.when(F.col("close_price") > 0, F.struct("date", "close_price"))))
    monthly = (dated.withColumns({name: measure.over(past) for name, measure in measures.items()})
               .groupBy("ins_code", "month_no").agg(*[F.first(name).alias(name) for name in measures], closes.alias("_closes")))

    def fall(state: F.Column, part: F.Column) -> F.Column:
        """Go on from ``state`` with a later part of the history: its highest and lowest close and the worst fall within it."""
        return F.struct(F.greatest(state["top"], part["top"]).alias("top"), F.least(state["low"], part["low"]).alias("low"),
                        F.greatest(state["fall"], part["fall"], 1 - part["low"] / state["top"]).alias("fall"))

    def worst(parts: F.Column) -> F.Column:
        none = F.lit(None).cast("double")
        return F.aggregate(parts, F.struct(none.alias("top"), none.alias("low"), F.lit(0.0).alias("fall")), fall)

    month_parts = F.transform("_closes", lambda c: F.struct(c["close_price"].alias("top"), c["close_price"].alias("low"), F.lit(0.0).alias("fall")))
    in_order = F.array_sort(F.collect_list(F.struct("month_no", "_part")).over(past))
    grouped = monthly.withColumn("_part", worst(month_parts)).withColumn("_parts", in_order)
    own, market = (F.when(F.col(c) >= NO_DEVIATION, F.col(c)) for c in ("_own", "_market"))
    deviation = F.when(F.col("_deviation") < NO_DEVIATION, 0.0).otherwise(F.col("_deviation"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month_no") / 12), F.col("month_no") % 12 + 1)
    return grouped.select(
        "ins_code", name.alias("month"), "n_returns", (deviation * math.sqrt(TRADING_DAYS)).alias("volatility"),
        (F.col("_covariance") / (market * market)).alias("beta"), (F.col("_covariance") / (own * market)).alias("correlation"),
        worst(F.col("_parts._part"))["fall"].alias("max_drawdown"))


# ---------------------------------------------------------------- gaps

def missing_downloads(bars: DataFrame, shareholders: DataFrame, flows: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Runs of an instrument's trading days that a per-day feed lacks, as ranges to download again.

    Only instruments of which a feed has at least one day are checked there.
    """
    def days(df: DataFrame, feed: str, column: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "ins_code", jalali.yyyymmdd_to_date(F.col(column)).alias("date"))

    landed = (days(shareholders, "shareholders", "req_date").unionByName(days(flows, "client_flows", "rec_date"))
              .unionByName(days(share_counts.filter("z_titad IS NOT NULL"), "share_counts", "d_even"))).distinct()
    checked = landed.select("feed", "ins_code").distinct()
    expected = bars.filter("date IS NOT NULL").select("ins_code", "date").distinct().join(checked, "ins_code")
    marked = expected.join(landed.withColumn("_landed", F.lit(1)), ["feed", "ins_code", "date"], "left")
    so_far = Window.partitionBy("feed", "ins_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    runs = marked.withColumn("_run", F.count("_landed").over(so_far)).filter("_landed IS NULL")
    return runs.groupBy("feed", "ins_code", "_run").agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count("*").alias("n_days")).drop("_run")


# ---------------------------------------------------------------- major holders

def shareholder_changes(history: DataFrame) -> DataFrame:
    """Who entered, left, bought or sold between one holder list of an instrument and the next.

    ``history`` has the lists (see ``equities.shareholder_history``).  Every
    holding counts as new in its own list and as old in the next one, so one
    grouping compares all lists.
    """
    holdings = (history.select("ins_code", "request_date", "name", "shares_no").distinct()
                .groupBy("ins_code", "request_date", "name").agg(F.coalesce(F.sum("shares_no"), F.lit(0)).alias("shares")))
    by_date = Window.partitionBy("ins_code").orderBy("request_date")
    lists = history.select("ins_code", "request_date").distinct().select(
        "ins_code", "request_date", F.lag("request_date").over(by_date).alias("before"),
        F.lead("request_date").over(by_date).alias("after"))
    shares, none = F.col("shares"), F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("request_date").alias("list_date"), F.col("before").alias("previous_date"),
                 none.alias("old"), shares.alias("new")),
        F.struct(F.col("after").alias("list_date"), F.col("request_date").alias("previous_date"),
                 shares.alias("old"), none.alias("new")))
    compared = (holdings.join(lists, ["ins_code", "request_date"]).select("ins_code", "name", F.inline(sides))
                .filter("list_date IS NOT NULL AND previous_date IS NOT NULL")
                .groupBy("ins_code", "list_date", "previous_date", "name")
                .agg(F.max("old").alias("old_shares"), F.max("new").alias("new_shares")))
    old, new = F.col("old_shares"), F.col("new_shares")
    change = F.when(old.isNull(), "entered").when(new.isNull(), "left").when(new > old, "increased").otherwise("decreased")
    return compared.filter(~old.eqNullSafe(new)).select(
        "ins_code", F.col("list_date").alias("request_date"), "previous_date", "name", change.alias("change"),
        "old_shares", "new_shares", (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("shares_change"))


# ---------------------------------------------------------------- candles

def intraday_candles(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Open, high, low, close, volume and average price of every instrument for each stretch of ``minutes``.

    ``minutes`` divides 60.  Cancelled trades and trades without a valid time
    are left out; stretches without trades give no row.
    """
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"minutes must divide 60, not {minutes}")
    order = F.struct("trade_ts", "trade_no")
    candles = (ticks.filter("NOT canceled AND trade_ts IS NOT NULL")
               .groupBy("ins_code", F.window("trade_ts", f"{minutes} minutes").alias("stretch"))
               .agg(F.min_by("price", order).alias("open_price"), F.max("price").alias("max_price"),
                    F.min("price").alias("min_price"), F.max_by("price", order).alias("close_price"),
                    F.count("*").alias("n_trades"), F.sum("volume").alias("volume"),
                    F.sum(F.col("price") * F.col("volume")).alias("value")))
    return candles.select("ins_code", F.col("stretch.start").alias("candle_start"), "open_price", "max_price", "min_price",
                          "close_price", "n_trades", "volume", "value",
                          F.try_divide("value", "volume").alias("average_price"))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for the tests

_ADJUSTED_BARS_SQL = f"""
    WITH bars AS ({equities.DAILY_PRICE_BARS_SQL}),
    events AS (
        SELECT DISTINCT ins_code, date, close_price, not_adjusted_close_price
        FROM ({market_feeds.PRICE_ADJUSTMENTS_SQL})
        WHERE ins_code IS NOT NULL AND date IS NOT NULL AND close_price > 0 AND not_adjusted_close_price > 0),
    factors AS (
        SELECT b.ins_code, b.date, product(e.close_price / e.not_adjusted_close_price) AS factor
        FROM bars b JOIN events e ON e.ins_code = b.ins_code AND e.date > b.date GROUP BY 1, 2),
    adjusted AS (
        SELECT b.* REPLACE ({", ".join(f"{p} * coalesce(factor, 1) AS {p}" for p in ADJUSTED_PRICES)}),
               coalesce(factor, 1) AS adjustment_factor
        FROM bars b LEFT JOIN factors f ON f.ins_code = b.ins_code AND f.date = b.date),
    returns AS (
        SELECT *, CASE WHEN close_price > 0 AND lag(close_price) OVER w > 0
                       THEN close_price / lag(close_price) OVER w - 1 END AS close_return
        FROM adjusted WINDOW w AS (PARTITION BY ins_code ORDER BY date))"""

ADJUSTED_PRICE_HISTORY_SQL = f"{_ADJUSTED_BARS_SQL} SELECT {', '.join(ADJUSTED_COLUMNS)} FROM returns"

INDUSTRY_DAILY_REPORT_SQL = f"""{_ADJUSTED_BARS_SQL},
    traded AS (
        SELECT r.*, i.industry_code FROM returns r JOIN instruments i USING (ins_code)
        WHERE i.trade_type = 'Ordinary' AND r.transaction_no > 0),
    prices AS (
        SELECT date, industry_code, count(*) AS n_traded, count(*) FILTER (close_return > 1e-9) AS n_up,
               count(*) FILTER (close_return < -1e-9) AS n_down, avg(close_return) AS mean_return, sum(value) AS value
        FROM traded GROUP BY 1, 2),
    flows AS (
        SELECT t.date, t.industry_code, sum(buy_n_value - sell_n_value) AS net,
               sum(buy_n_value) FILTER (both_known) AS bought, sum(buy_n_count) FILTER (both_known) AS buyers,
               sum(sell_n_value) FILTER (both_known) AS sold, sum(sell_n_count) FILTER (both_known) AS sellers
        FROM traded t JOIN (SELECT *, buy_n_count IS NOT NULL AND sell_n_count IS NOT NULL AS both_known FROM client_flows) f
          ON f.ins_code = t.ins_code AND {duck.yyyymmdd("f.rec_date")} = t.date
        GROUP BY 1, 2)
    SELECT p.date, {duck.jalali_text("p.date")} AS date_jalali, p.industry_code, n_traded, n_up, n_down, mean_return, value,
           net AS retail_net_value, (bought / nullif(buyers, 0)) / nullif(sold / nullif(sellers, 0), 0) AS retail_buyer_power
    FROM prices p LEFT JOIN flows f ON f.date = p.date AND f.industry_code = p.industry_code"""

SHAREHOLDER_CHANGES_SQL = f"""
    WITH history AS ({equities.SHAREHOLDER_HISTORY_SQL}),
    holdings AS (
        SELECT ins_code, request_date, name, sum(shares_no)::BIGINT AS shares
        FROM (SELECT DISTINCT ins_code, request_date, name, shares_no FROM history) GROUP BY 1, 2, 3),
    lists AS (
        SELECT ins_code, request_date, lag(request_date) OVER (PARTITION BY ins_code ORDER BY request_date) AS previous_date
        FROM (SELECT DISTINCT ins_code, request_date FROM history)),
    new AS (SELECT l.*, h.name, h.shares FROM lists l JOIN holdings h USING (ins_code, request_date)
            WHERE previous_date IS NOT NULL),
    old AS (SELECT l.*, h.name, h.shares FROM lists l
            JOIN holdings h ON h.ins_code = l.ins_code AND h.request_date = l.previous_date),
    compared AS (
        SELECT coalesce(n.ins_code, o.ins_code) AS ins_code, coalesce(n.request_date, o.request_date) AS request_date,
               coalesce(n.previous_date, o.previous_date) AS previous_date, coalesce(n.name, o.name) AS name,
               o.shares AS old_shares, n.shares AS new_shares
        FROM new n FULL JOIN old o ON o.ins_code = n.ins_code AND o.request_date = n.request_date
                                  AND o.name IS NOT DISTINCT FROM n.name)
    SELECT ins_code, request_date, previous_date, name,
           CASE WHEN old_shares IS NULL THEN 'entered' WHEN new_shares IS NULL THEN 'left'
                WHEN new_shares > old_shares THEN 'increased' ELSE 'decreased' END AS change,
           old_shares, new_shares, coalesce(new_shares, 0) - coalesce(old_shares, 0) AS shares_change
    FROM compared WHERE old_shares IS DISTINCT FROM new_shares"""

INTRADAY_CANDLES_SQL = f"""
    SELECT ins_code, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS candle_start,
           arg_min(price, (trade_ts, trade_no)) AS open_price, max(price) AS max_price, min(price) AS min_price,
           arg_max(price, (trade_ts, trade_no)) AS close_price, count(*) AS n_trades, sum(volume)::BIGINT AS volume,
           sum(price * volume) AS value, sum(price * volume) / nullif(sum(volume), 0) AS average_price
    FROM ({equities.INTRADAY_TRADE_TICKS_SQL})
    WHERE NOT canceled AND trade_ts IS NOT NULL GROUP BY 1, 2"""
