"""Market indexes: latest status, daily history, intraday ticks and members.

Index ticks carry the level through the session.  The two extreme fields
arrive in either order, so the day's low and high are their ``least`` and
``greatest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.rows import latest_per_key, time_of_day
from sarraf.functions.text import ticker_key
from sarraf.operators import equity_reports
from sarraf.operators.equities import shape_bars

# One index name is published without a space before its parenthesis; this is the fix.
NAME_FIXES = {"شاخص قیمت(وزنی-ارزشی)": "شاخص قیمت (وزنی-ارزشی)"}
# Name of the index of all shares on the main market.
MAIN_INDEX = "شاخص کل"

STATUS_COLUMNS = ["index_code", "index_name", "date", "hour_minute", "value", "min_value", "max_value",
                  "percentage_change", "change"]


def index_name(raw: F.Column) -> F.Column:
    name = ticker_key(raw)
    for bad, good in NAME_FIXES.items():
        name = F.replace(name, F.lit(bad), F.lit(good))
    return name


def shape_status(ticks: DataFrame) -> DataFrame:
    """Project index ticks onto the status columns."""
    return ticks.select(
        F.col("ins_code").alias("index_code"),
        index_name(F.col("l_val30")).alias("index_name"),
        jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
        F.col("h_even").alias("hour_minute"),
        F.col("x_dr_niv_j_idx004").alias("value"),
        F.least("x_ph_niv_j_idx004", "x_pb_niv_j_idx004").alias("min_value"),
        F.greatest("x_ph_niv_j_idx004", "x_pb_niv_j_idx004").alias("max_value"),
        F.col("x_var_idx_j_rf_v").alias("percentage_change"),
        F.col("index_change").alias("change"))


def index_status(ticks: DataFrame) -> DataFrame:
    """Latest tick of every index by (d_even, h_even)."""
    return shape_status(latest_per_key(ticks, ["ins_code"], ["d_even", "h_even"]))


def _choose(ticks: DataFrame, index: str | None) -> DataFrame:
    """Ticks of all indexes, or of the one whose normalised status name equals ``index``."""
    if index is None:
        return ticks
    wanted = (index_status(ticks).filter(F.col("index_name") == F.lit(index))
              .select(F.col("index_code").alias("ins_code")))
    return ticks.join(wanted, "ins_code", "left_semi")


def index_history(ticks: DataFrame, index: str | None = None) -> DataFrame:
    """Daily closing level: the level of each day's latest tick."""
    daily = latest_per_key(_choose(ticks, index).select("ins_code", "d_even", "h_even", "x_dr_niv_j_idx004"),
                           ["ins_code", "d_even"], ["h_even"])
    shaped = daily.select(F.col("ins_code").alias("index_code"),
                          jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
                          F.col("x_dr_niv_j_idx004").alias("value"))
    return jalali.with_twins(shaped, {"date": "date_jalali"}, ["index_code", "date", "date_jalali", "value"])


def index_intraday(ticks: DataFrame, index: str | None = None) -> DataFrame:
    """All ticks of each index's latest session."""
    chosen = _choose(ticks, index)
    last = chosen.groupBy("ins_code").agg(F.max("d_even").alias("d_even"))
    session = chosen.join(last, ["ins_code", "d_even"], "left_semi")
    shaped = session.select(
        F.col("ins_code").alias("index_code"),
        jalali.yyyymmdd_to_date(F.col("d_even")).alias("date"),
        time_of_day(F.col("h_even")).alias("time"),
        F.col("x_dr_niv_j_idx004").alias("value"),
        F.least("x_ph_niv_j_idx004", "x_pb_niv_j_idx004").alias("min_value"),
        F.greatest("x_ph_niv_j_idx004", "x_pb_niv_j_idx004").alias("max_value"),
        F.col("x_var_idx_j_rf_v").alias("percentage_change"))
    return jalali.with_twins(shaped, {"date": "date_jalali"}, [
        "index_code", "date", "date_jalali", "time", "value", "min_value", "max_value", "percentage_change"])


# ---------------------------------------------------------------- members

def member_periods(weights: DataFrame) -> DataFrame:
    """Periods of membership (index_code, ins_code, weight, ``first``, ``last``), each as fetched latest.

    ``last`` is null while a period is open.
    """
    latest = latest_per_key(weights, ["index_code", "ins_code", "from_date"], ["fetched_at", F.col("to_date")])
    return latest.select("index_code", "ins_code", "weight", jalali.yyyymmdd_to_date(F.col("from_date")).alias("first"),
                         jalali.yyyymmdd_to_date(F.col("to_date")).alias("last")).filter("first IS NOT NULL")


def members_on(weights: DataFrame, as_of: F.Column) -> DataFrame:
    """Members on one day with their weights; of periods that overlap, the one that began last counts."""
    current = member_periods(weights).filter((F.col("first") <= as_of) & (F.col("last").isNull() | (F.col("last") >= as_of)))
    return latest_per_key(current, ["index_code", "ins_code"], ["first"]).select("index_code", "ins_code", "weight")


def with_members(days: DataFrame, key: str, weights: DataFrame, until: F.Column) -> DataFrame:
    """Join ``days`` by ``key`` (index_code or ins_code) to the members of their ``date``, up to ``until``; adds the other code and the weight.

    Of periods that overlap, the one that began last counts.  A period has a
    row for each month that it touches, not for each day, so months join by
    equality.  These are many more rows than Spark expects from the size of
    ``weights``, so they are sorted and merged; a copy for each executor would
    have to fit the driver first.
    """
    end = F.least("last", until)
    months = F.explode(F.sequence(F.trunc("first", "month"), end, F.expr("INTERVAL 1 MONTH")))
    periods = member_periods(weights).filter(F.col("first") <= end).withColumn("_month", months)
    members = periods.groupBy("index_code", "ins_code", "_month").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "weight")), asc=False).alias("_periods"))
    current = F.filter("_periods", lambda p: (p["first"] <= F.col("date")) & (p["last"].isNull() | (p["last"] >= F.col("date"))))
    joined = days.withColumn("_month", F.trunc("date", "month")).join(members.hint("merge"), [key, "_month"])
    return (joined.withColumn("_period", F.get(current, F.lit(0))).filter("_period IS NOT NULL")
            .withColumn("weight", F.col("_period.weight")).drop("_month", "_periods", "_period"))


def index_members(weights: DataFrame, ticks: DataFrame, instruments: DataFrame, prices: DataFrame, as_of=None) -> DataFrame:
    """Members of every index on ``as_of`` with their share of its weight and latest quote up to that day.

    ``as_of`` defaults to the latest day with index ticks.  ``prices`` are raw
    daily rows; of a day's copies the latest fetched counts.  Members without
    a label or a quote have nulls there.
    """
    tick_date = jalali.yyyymmdd_to_date(F.col("d_even"))
    day = F.lit(as_of).cast("date") if as_of is not None else ticks.agg(F.max(tick_date)).scalar()
    members = members_on(weights, day)
    total = members.groupBy("index_code").agg(F.sum("weight").alias("_total"))
    names = index_status(ticks).select("index_code", "index_name")
    labels = instruments.select("ins_code", ticker_key(F.col("ticker")).alias("ticker"), ticker_key(F.col("name")).alias("name"))
    latest = latest_per_key(prices.filter(tick_date <= day), ["ins_code"], ["d_even", "fetched_at", "batch_id"])
    quotes = shape_bars(latest).withColumnRenamed("transaction_no", "trade_count")
    return (members.join(total, "index_code").join(names, "index_code", "left").join(labels, "ins_code", "left")
            .join(quotes, "ins_code", "left").select(
        "index_code", "index_name", "ins_code", "ticker", "name", F.try_divide("weight", "_total").alias("weight_share"),
        "date", "date_jalali", "close_price", "last_price", "price_change", "first_price", "min_price", "max_price",
        "yesterday_price", "trade_count", "volume", "value"))


def index_member_history(weights: DataFrame, ticks: DataFrame, bars: DataFrame, instruments: DataFrame, days: int = 30) -> DataFrame:
    """Closing prices of each index's members over its last ``days`` sessions, labelled by ticker.

    The sessions are the index's own trading days and the members those of
    each session, so a company that left shows its prices until then.
    """
    date = jalali.yyyymmdd_to_date(F.col("d_even"))
    sessions = ticks.select(F.col("ins_code").alias("index_code"), date.alias("date")).distinct()
    latest_first = Window.partitionBy("index_code").orderBy(F.desc("date"))
    recent = sessions.withColumn("_rank", F.row_number().over(latest_first)).filter(F.col("_rank") <= days).drop("_rank")
    members = with_members(recent, "index_code", weights, ticks.agg(F.max(date)).scalar())
    labels = instruments.select("ins_code", ticker_key(F.col("ticker")).alias("ticker"))
    return (members.join(bars.select("ins_code", "date", "date_jalali", "close_price"), ["ins_code", "date"])
            .join(labels, "ins_code", "left")
            .select("index_code", "ins_code", "ticker", "date", "date_jalali", "close_price"))


def index_contributions(weights: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Every member's share of its index on each day, its return and what that adds to the index's return.

    ``adjusted`` is the adjusted price history.  Members count with the
    weights of their time, if the weight is above 0 and they have a return.
    """
    returns = adjusted.filter("close_return IS NOT NULL").select("ins_code", "date", "close_return")
    members = with_members(returns, "ins_code", weights, adjusted.agg(F.max("date")).scalar()).filter("weight > 0")
    day = Window.partitionBy("index_code", "date")
    share = F.col("weight") / F.sum("weight").over(day)
    shared = members.select("index_code", "date", "ins_code", share.alias("weight_share"), "close_return")
    return shared.withColumn("contribution", F.col("weight_share") * F.col("close_return")).withColumn(
        "index_return", F.sum("contribution").over(day))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_NAME_SQL = duck.ticker_key("l_val30")

for _bad, _good in NAME_FIXES.items():
    _NAME_SQL = f"replace({_NAME_SQL}, '{_bad}', '{_good}')"

_DATE_SQL = duck.yyyymmdd("d_even")
_HHMMSS_SQL = "lpad(CAST(h_even AS VARCHAR), 6, '0')"
_TIME_SQL = f"substr({_HHMMSS_SQL}, 1, 2) || ':' || substr({_HHMMSS_SQL}, 3, 2) || ':' || substr({_HHMMSS_SQL}, 5, 2)"

INDEX_STATUS_SQL = f"""
    SELECT ins_code AS index_code, {_NAME_SQL} AS index_name, {_DATE_SQL} AS date, h_even AS hour_minute,
           x_dr_niv_j_idx004 AS value, least(x_ph_niv_j_idx004, x_pb_niv_j_idx004) AS min_value,
           greatest(x_ph_niv_j_idx004, x_pb_niv_j_idx004) AS max_value,
           x_var_idx_j_rf_v AS percentage_change, index_change AS change
    FROM index_ticks QUALIFY row_number() OVER (PARTITION BY ins_code ORDER BY d_even DESC, h_even DESC) = 1"""

INDEX_HISTORY_SQL = f"""
    SELECT ins_code AS index_code, {_DATE_SQL} AS date, {duck.jalali_text(_DATE_SQL)} AS date_jalali,
           x_dr_niv_j_idx004 AS value
    FROM index_ticks QUALIFY row_number() OVER (PARTITION BY ins_code, d_even ORDER BY h_even DESC) = 1"""

INDEX_INTRADAY_SQL = f"""
    SELECT ins_code AS index_code, {_DATE_SQL} AS date, {duck.jalali_text(_DATE_SQL)} AS date_jalali, {_TIME_SQL} AS time,
           x_dr_niv_j_idx004 AS value, least(x_ph_niv_j_idx004, x_pb_niv_j_idx004) AS min_value,
           greatest(x_ph_niv_j_idx004, x_pb_niv_j_idx004) AS max_value, x_var_idx_j_rf_v AS percentage_change
    FROM index_ticks QUALIFY d_even = max(d_even) OVER (PARTITION BY ins_code)"""

INDEX_CONTRIBUTIONS_SQL = f"""
    WITH returns AS ({equity_reports.ADJUSTED_PRICE_HISTORY_SQL}),
    periods AS (
        SELECT index_code, ins_code, weight, {duck.yyyymmdd("from_date")} AS a, {duck.yyyymmdd("to_date")} AS b
        FROM index_weights QUALIFY row_number() OVER (
            PARTITION BY index_code, ins_code, from_date ORDER BY fetched_at DESC, to_date DESC NULLS LAST) = 1),
    members AS (
        SELECT p.index_code, r.date, r.ins_code, p.weight, r.close_return
        FROM returns r JOIN periods p ON p.ins_code = r.ins_code AND r.date >= p.a AND (p.b IS NULL OR r.date <= p.b)
        QUALIFY row_number() OVER (PARTITION BY p.index_code, r.date, r.ins_code ORDER BY p.a DESC) = 1),
    shares AS (
        SELECT *, weight / sum(weight) OVER (PARTITION BY index_code, date) AS weight_share
        FROM members WHERE weight > 0 AND close_return IS NOT NULL)
    SELECT index_code, date, ins_code, weight_share, close_return, weight_share * close_return AS contribution,
           sum(weight_share * close_return) OVER (PARTITION BY index_code, date) AS index_return
    FROM shares"""
