"""Bond yield grids and the risk-free rate.

Bond grids land as text cells: prices like ``1,234/56``, yields like
``33/72%`` and Jalali dates, possibly with Persian digits.  Yields become
fractions; the word for "matured" in the yield cell marks matured bonds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.numbers import amount, yield_fraction
from sarraf.functions.text import grid_text

# Yield cell of a matured bond ("matured").
MATURED = "سررسید شده"
# Ticker prefixes of treasury bills (Islamic treasury bills and their predecessors).
TREASURY_BILL_PREFIXES = ("اخزا", "سخاب")
# Days to maturity at which the yield curve is read.
TENORS = (30, 90, 180, 365, 730)


def _bond_grid(quotes: DataFrame, grid: str, include_matured: bool, with_simple_return: bool) -> DataFrame:
    rows = (quotes.filter(F.col("grid") == grid)
            .withColumn("ticker", grid_text(F.col("ticker")))
            .dropDuplicates(["batch_id", "ticker"]))
    matured = F.coalesce(grid_text(F.col("ytm")) == MATURED, F.lit(False))
    traded = jalali.parse_text("trade_date")
    maturity = jalali.parse_text("maturity_date")
    cols = [
        "batch_id",
        F.col("fetched_at").cast("date").alias("snapshot_date"),
        "ticker",
        amount(F.col("price")).alias("last_traded_price"),
        traded.alias("last_traded_date"),
        maturity.alias("maturity_date"),
        F.when(~matured, yield_fraction(F.col("ytm"))).alias("ytm"),
    ]
    if with_simple_return:
        cols.append(F.when(~matured, yield_fraction(F.col("simple_return"))).alias("simple_return"))
    cols.append(matured.alias("is_matured"))
    order = ["batch_id", "snapshot_date", "ticker", "last_traded_price", "last_traded_date",
             "last_traded_date_jalali", "maturity_date", "maturity_date_jalali", "ytm"]
    order += ["simple_return", "is_matured"] if with_simple_return else ["is_matured"]
    out = jalali.with_twins(rows.select(*cols), {"last_traded_date": "last_traded_date_jalali",
                                                 "maturity_date": "maturity_date_jalali"}, order)
    return out if include_matured else out.filter(~F.col("is_matured"))


def zero_coupon_bonds(quotes: DataFrame, include_matured: bool = False) -> DataFrame:
    """Zero-coupon bonds and treasury bills, one row per (batch_id, ticker)."""
    return _bond_grid(quotes, "zero_coupon", include_matured, with_simple_return=True)


def coupon_bonds(quotes: DataFrame, include_matured: bool = False) -> DataFrame:
    """Coupon-paying bonds, one row per (batch_id, ticker); no simple return."""
    return _bond_grid(quotes, "coupon", include_matured, with_simple_return=False)


def rate_bills(zero_coupon: DataFrame) -> DataFrame:
    """Per bond snapshot date, the live treasury bills last traded on its latest trade date, the ``rate_date``."""
    is_bill = F.lit(False)
    for prefix in TREASURY_BILL_PREFIXES:
        is_bill = is_bill | F.col("ticker").contains(prefix)
    bills = zero_coupon.filter(is_bill & F.col("ytm").isNotNull() & F.col("last_traded_date").isNotNull())
    # A snapshot date has at most as many bills as were landed on it.
    latest = F.max("last_traded_date").over(Window.partitionBy("snapshot_date"))
    return (bills.select("snapshot_date", "last_traded_date", "maturity_date", "ytm", latest.alias("rate_date"))
            .filter("last_traded_date = rate_date").drop("last_traded_date"))


def risk_free_rate(zero_coupon: DataFrame) -> DataFrame:
    """Per bond snapshot date, the mean yield of the treasury bills last traded on the latest trade date.

    All batches of a date count.  A date without a priced, dated bill gives no row.
    """
    return rate_bills(zero_coupon).groupBy("snapshot_date", "rate_date").agg(
        F.avg("ytm").alias("risk_free_rate"), F.count("*").alias("n_bills"))


def daily_rates(rates: DataFrame, until: Column) -> DataFrame:
    """The risk-free rate on every calendar day from the first bond snapshot date to ``until``: (day, risk_free_rate).

    Each rate holds until the day before the next snapshot date.  There is one
    row a day, so the sorted history fits one row and joins use plain equality.
    """
    history = rates.groupBy().agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "risk_free_rate"))).alias("dated"))
    dated = history.select("dated", F.posexplode("dated").alias("at", "rate"))
    next_date = F.get("dated", F.col("at") + 1).getField("snapshot_date")
    first = F.col("rate.snapshot_date")
    last = F.coalesce(F.date_sub(next_date, 1), F.greatest(first, until))
    return dated.select(F.explode(F.sequence(first, last)).alias("day"), "rate.risk_free_rate")


def rate_as_of(dates: DataFrame, rates: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """For each distinct date, the risk-free rate of the latest bond snapshot date on or before it."""
    days = daily_rates(rates, dates.agg(F.max(date_col)).scalar()).withColumnRenamed("day", date_col)
    return dates.select(date_col).distinct().join(days, date_col)


def treasury_yield_curve(zero_coupon: DataFrame, tenors: Sequence[int] = TENORS) -> DataFrame:
    """Yields at standard maturities (``tenors``, in days) on each bond snapshot date.

    The points are the bills behind the date's risk-free rate that mature
    after it, with bills of equal days averaged.  Between points the yield
    lies on a straight line; beyond them it is null.
    """
    days = F.datediff("maturity_date", "snapshot_date")
    points = (rate_bills(zero_coupon).withColumn("days", days).filter("days > 0")
              .groupBy("snapshot_date", "rate_date", "days").agg(F.avg("ytm").alias("ytm")))
    asked = points.withColumn("tenor", F.explode(F.array(*[F.lit(int(t)) for t in sorted(set(tenors))])))
    point = F.struct("days", "ytm")
    around = asked.groupBy("snapshot_date", "tenor", "rate_date").agg(
        F.max(F.when(F.col("days") <= F.col("tenor"), point)).alias("lo"),
        F.min(F.when(F.col("days") >= F.col("tenor"), point)).alias("hi"), F.count("*").alias("n_points"))
    part = (F.col("tenor") - F.col("lo.days")) / (F.col("hi.days") - F.col("lo.days"))
    line = F.col("lo.ytm") * (1 - part) + F.col("hi.ytm") * part
    # Rounding must not take the yield beyond its two points.
    inside = F.greatest(F.least(line, F.greatest("lo.ytm", "hi.ytm")), F.least("lo.ytm", "hi.ytm"))
    curve = F.when(F.col("lo.days") == F.col("hi.days"), F.col("lo.ytm")).when(
        F.col("lo").isNotNull() & F.col("hi").isNotNull(), inside)
    return around.select("snapshot_date", "tenor", "rate_date", curve.alias("yield"), "n_points")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests


def _grid_sql(name: str, simple_return: bool) -> str:
    ytm_text = duck.grid_text("ytm")
    matured = f"coalesce({ytm_text} = '{MATURED}', false)"

    def frac(c):
        plain = f"trim(replace(replace({duck.ascii_digits(c)}, '%', ' '), '/', '.'), ' ')"
        return f"{duck.number(plain)} / 100.0"

    extra = f"CASE WHEN NOT is_matured THEN {frac('simple_return')} END AS simple_return," if simple_return else ""
    return f"""
        WITH rows AS (
            SELECT *, {duck.grid_text('ticker')} AS clean_ticker, {matured} AS is_matured FROM bond_quotes
            WHERE grid = '{name}'
            QUALIFY row_number() OVER (PARTITION BY batch_id, {duck.grid_text('ticker')} ORDER BY page, row_no) = 1)
        SELECT batch_id, CAST(fetched_at AS DATE) AS snapshot_date, clean_ticker AS ticker,
               {duck.amount('price')} AS last_traded_price,
               {duck.parse_jalali('trade_date')} AS last_traded_date,
               {duck.jalali_text(duck.parse_jalali('trade_date'))} AS last_traded_date_jalali,
               {duck.parse_jalali('maturity_date')} AS maturity_date,
               {duck.jalali_text(duck.parse_jalali('maturity_date'))} AS maturity_date_jalali,
               CASE WHEN NOT is_matured THEN {frac('ytm')} END AS ytm, {extra} is_matured
        FROM rows WHERE NOT is_matured"""


ZERO_COUPON_BONDS_SQL = _grid_sql("zero_coupon", True)
_IS_BILL_SQL = " OR ".join(f"contains(ticker, '{p}')" for p in TREASURY_BILL_PREFIXES)

RISK_FREE_RATE_SQL = f"""
    WITH bills AS (SELECT * FROM ({ZERO_COUPON_BONDS_SQL})
                   WHERE ({_IS_BILL_SQL}) AND ytm IS NOT NULL AND last_traded_date IS NOT NULL),
         latest AS (SELECT snapshot_date, max(last_traded_date) AS rate_date FROM bills GROUP BY 1)
    SELECT l.snapshot_date, l.rate_date, avg(b.ytm) AS risk_free_rate, count(*) AS n_bills
    FROM latest l JOIN bills b ON b.snapshot_date = l.snapshot_date AND b.last_traded_date = l.rate_date
    GROUP BY 1, 2"""

TREASURY_YIELD_CURVE_SQL = f"""
    WITH bills AS (SELECT * FROM ({ZERO_COUPON_BONDS_SQL})
                   WHERE ({_IS_BILL_SQL}) AND ytm IS NOT NULL AND last_traded_date IS NOT NULL),
    points AS (
        SELECT snapshot_date, last_traded_date AS rate_date, maturity_date - snapshot_date AS days, avg(ytm) AS y
        FROM (SELECT * FROM bills QUALIFY last_traded_date = max(last_traded_date) OVER (PARTITION BY snapshot_date))
        WHERE maturity_date > snapshot_date GROUP BY 1, 2, 3),
    around AS (
        SELECT snapshot_date, tenor, rate_date, max(days) FILTER (days <= tenor) AS a, min(days) FILTER (days >= tenor) AS b,
               arg_max(y, days) FILTER (days <= tenor) AS ya, arg_min(y, days) FILTER (days >= tenor) AS yb,
               count(*) AS n_points
        FROM points, (SELECT unnest({list(TENORS)}) AS tenor) GROUP BY 1, 2, 3)
    SELECT snapshot_date, tenor, rate_date, CASE WHEN a = b THEN ya ELSE ya + (yb - ya) * (tenor - a) / (b - a) END AS yield,
           n_points
    FROM around"""

COUPON_BONDS_SQL = _grid_sql("coupon", False)
