"""Option analytics: historical volatility, Black-Scholes-Merton prices, Greeks, implied volatility.

Plan shape.  Daily bars shuffle once by instrument; a running window over
each instrument's bars gives, for every bar, the count of bars and the
sample deviation of log returns so far.  Each (underlying, snapshot date)
that a board needs then picks the last bar on or before its date with a
second window over the same key (an as-of join in linear time, never a
range join over an instrument's history).  The rate is one row per bond
snapshot date.  Pricing itself is a projection over the board: d1 and d2
are staged once per pair and shared by both legs and every measure.
Implied volatility is a vectorised bisection in an Arrow-batched pandas UDF,
the one place where an iterative solver is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sarraf.functions import duck, normal
from sarraf.operators import bonds, equities, options

DEFAULT_MIN_HISTORY = 30
NEAR_EXPIRY_DAYS = 10
MIN_WINDOW, MAX_WINDOW = 5, 30
IV_BRACKET = (1e-6, 5.0)
IV_STEPS = 60


# ---------------------------------------------------------------- history

def _returns(bars: DataFrame) -> DataFrame:
    """(ins_code, date, close, ret): log close-to-close return between consecutive bars by date."""
    by_date = Window.partitionBy("ins_code").orderBy("date")
    close = F.col("close_price")
    prev = F.lag(close).over(by_date)
    ret = F.when((close > 0) & (prev > 0), F.ln(close / prev))
    return (bars.filter(F.col("date").isNotNull())
            .select("ins_code", "date", close.alias("close"), ret.alias("ret")))


def historical_volatility(bars: DataFrame, as_of=None) -> DataFrame:
    """Per instrument: bars up to ``as_of``, non-null returns and their sample deviation.

    ``as_of`` defaults to the latest bar date.  Returns are not annualised.
    One shuffle by instrument serves both the lag and the aggregate.
    """
    cap = F.lit(as_of).cast("date") if as_of is not None else bars.agg(F.max("date")).scalar()
    kept = bars.filter(F.col("date") <= cap)
    rets = _returns(kept)
    return rets.groupBy("ins_code").agg(
        F.first(cap).alias("as_of"),
        F.count("*").alias("n_bars"),
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("return_stddev"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"))


def history_stats_as_of(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """History statistics of each requested (ins_code, as_of) from bars on or before as_of.

    ``requests`` has columns ins_code and as_of.  Output: ins_code, as_of,
    n_bars (0 without bars), n_returns, return_stddev.  Linear in the bars:
    running aggregates per bar, then a last-value-so-far pick for requests.
    """
    running = Window.partitionBy("ins_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    stats = _returns(bars).select(
        "ins_code", "date", F.lit(0).alias("_is_request"),
        F.struct(F.count("*").over(running).alias("n_bars"),
                 F.count("ret").over(running).alias("n_returns"),
                 F.stddev_samp("ret").over(running).alias("return_stddev")).alias("_stats"))
    asks = requests.select("ins_code", F.col("as_of").alias("date"), F.lit(1).alias("_is_request"),
                           F.lit(None).cast(stats.schema["_stats"].dataType).alias("_stats")).distinct()
    ordered = (Window.partitionBy("ins_code").orderBy("date", "_is_request")
               .rowsBetween(Window.unboundedPreceding, 0))
    picked = (stats.unionByName(asks)
              .withColumn("_last", F.last("_stats", ignorenulls=True).over(ordered))
              .filter(F.col("_is_request") == 1))
    return picked.select("ins_code", F.col("date").alias("as_of"),
                         F.coalesce(F.col("_last.n_bars"), F.lit(0)).alias("n_bars"),
                         F.coalesce(F.col("_last.n_returns"), F.lit(0)).alias("n_returns"),
                         F.col("_last.return_stddev").alias("return_stddev"))


# ---------------------------------------------------------------- inputs

def pricing_inputs(board: DataFrame, bars: DataFrame, rates: DataFrame | None, window: int | None = None,
                   rate: float | None = None, min_history: int = DEFAULT_MIN_HISTORY,
                   quoted: DataFrame | None = None) -> DataFrame:
    """Board plus n, window, skip_reason, volatility and rate for every pair.

    ``rates`` is the output of :func:`bonds.risk_free_rate`; a given ``rate``
    replaces it.  ``quoted`` has at least the board's pairs of
    instrument_code_ua and snapshot_date, if there is a cheaper source than
    the board.  Skip reasons, first that applies: short_history,
    near_expiry, small_window, no_returns, zero_volatility.
    """
    quoted = board if quoted is None else quoted
    requests = quoted.select(F.col("instrument_code_ua").alias("ins_code"),
                             F.col("snapshot_date").alias("as_of")).distinct()
    stats = history_stats_as_of(bars, requests).withColumnsRenamed(
        {"ins_code": "instrument_code_ua", "as_of": "snapshot_date"})
    df = board.join(stats, ["instrument_code_ua", "snapshot_date"], "left")
    if rate is not None:
        df = df.withColumn("risk_free_rate", F.lit(float(rate)))
    elif rates is not None:
        days = bonds.daily_rates(rates, quoted.agg(F.max("snapshot_date")).scalar())
        df = df.join(days.withColumnRenamed("day", "snapshot_date"), "snapshot_date", "left")
    else:
        df = df.withColumn("risk_free_rate", F.lit(None).cast("double"))

    m = "least(n_bars_, days_to_maturity)"
    if window is None:
        w = f"least({MAX_WINDOW}, greatest({MIN_WINDOW}, floor({m} / 2)))"
    else:
        w = f"least({int(window)}, {m})"
    staged = df.select(
        "*",
        F.expr("coalesce(n_bars, 0)").alias("n_bars_"),
        F.expr(f"CAST({w} AS INT)").alias("_w"),
        F.expr(f"CASE WHEN n_bars_ < {int(min_history)} THEN 'short_history' "
               f"WHEN days_to_maturity < {NEAR_EXPIRY_DAYS} THEN 'near_expiry' "
               f"WHEN _w < {MIN_WINDOW} THEN 'small_window' "
               "WHEN return_stddev IS NULL THEN 'no_returns' "
               "WHEN return_stddev = 0 THEN 'zero_volatility' END").alias("skip_reason"),
        F.expr("CASE WHEN skip_reason IS NULL OR skip_reason NOT IN ('short_history', 'near_expiry') "
               "THEN _w END").alias("window"),
        F.expr("CASE WHEN skip_reason IS NULL THEN sqrt(_w) * return_stddev "
               "WHEN skip_reason = 'zero_volatility' THEN 0.0D END").alias("volatility"))
    keep = [c for c in staged.columns if c not in ("n_bars", "_w")]
    return staged.select(*keep).withColumnRenamed("n_bars_", "n_bars")


# ---------------------------------------------------------------- measures

def _staged_columns() -> list[Column]:
    """t, d1, d2, the discounted strike and the normal tails, each once per pair.

    Later items refer to earlier ones by name (lateral column aliases), so
    the whole staging is one projection call and the analyser runs once.
    """
    return [
        F.expr("skip_reason IS NULL AND last_price_ua > 0 AND strike_price > 0 "
               "AND risk_free_rate IS NOT NULL AND days_to_maturity > 0").alias("_ok"),
        F.expr("days_to_maturity / 365.0D").alias("_t"),
        F.expr("sqrt(_t)").alias("_sqrt_t"),
        F.expr("strike_price * exp(-risk_free_rate * _t)").alias("_disc"),
        F.expr("volatility * _sqrt_t").alias("_vst"),
        F.expr("CASE WHEN _ok THEN (ln(last_price_ua / strike_price) "
               "+ (risk_free_rate + volatility * volatility / 2.0D) * _t) / _vst END").alias("_d1"),
        F.expr("_d1 - _vst").alias("_d2"),
        F.expr("abs(_d1)").alias("_a1"),
        F.expr("abs(_d2)").alias("_a2"),
        normal.tail("_a1").alias("_c1"),
        normal.tail("_a2").alias("_c2"),
        F.expr(normal.pdf_sql("_d1")).alias("_phi1"),
        F.expr(normal.cdf_from_tail_sql("_d1", "_c1")).alias("_n_d1"),
        F.expr(normal.cdf_from_tail_sql("-_d1", "_c1")).alias("_n_md1"),
        F.expr(normal.cdf_from_tail_sql("_d2", "_c2")).alias("_n_d2"),
        F.expr(normal.cdf_from_tail_sql("-_d2", "_c2")).alias("_n_md2"),
    ]


def _leg_measures(call: bool) -> dict[str, Column]:
    """Measures of one leg over the staged columns; omega is +1 for a call, -1 for a put."""
    n1, n2, w = ("_n_d1", "_n_d2", "1.0D") if call else ("_n_md1", "_n_md2", "-1.0D")
    ok = "CASE WHEN _ok THEN"
    return {
        "bsm_price": F.expr(f"{ok} {w} * (last_price_ua * {n1} - _disc * {n2}) "
                            "WHEN skip_reason = 'zero_volatility' THEN 0.0D END"),
        "delta": F.expr(f"{ok} {w} * {n1} END"),
        "gamma": F.expr(f"{ok} _phi1 / (last_price_ua * _vst) END"),
        "theta": F.expr(f"{ok} -last_price_ua * _phi1 * volatility / (2.0D * _sqrt_t)"
                        f" - {w} * risk_free_rate * _disc * {n2} END"),
        "vega": F.expr(f"{ok} last_price_ua * _sqrt_t * _phi1 END"),
        "rho": F.expr(f"{ok} {w} * _t * _disc * {n2} END"),
    }


def np_bsm_price(spot, strike, years, rate, sigma, omega):
    """Vectorised BSM price with the same normal CDF as the Spark expressions."""
    with np.errstate(all="ignore"):
        sqrt_t = np.sqrt(years)
        vst = sigma * sqrt_t
        d1 = (np.log(spot / strike) + (rate + sigma * sigma / 2.0) * years) / vst
        d2 = d1 - vst
        disc = strike * np.exp(-rate * years)
        return omega * (spot * normal.np_cdf(omega * d1) - disc * normal.np_cdf(omega * d2))


def np_implied_volatility(spot, strike, years, rate, omega, premium,
                          bracket=IV_BRACKET, steps=IV_STEPS, eligible=None):
    """Sigma in ``bracket`` at which the BSM price equals ``premium``; NaN where there is none.

    The price is increasing in sigma, so a bracketed root exists exactly when
    the premium lies between the prices at the two ends; bisection then
    narrows the bracket to 5 / 2**steps.  Only rows marked ``eligible`` (all
    by default) are iterated; the others give NaN without any work.
    """
    spot, strike, years, rate, omega, premium = (
        np.asarray(a, dtype="float64") for a in (spot, strike, years, rate, omega, premium))
    out = np.full(spot.shape, np.nan)
    if eligible is not None:
        rows = np.flatnonzero(np.asarray(eligible, dtype=bool))
        if rows.size == 0:
            return out
        out[rows] = np_implied_volatility(spot[rows], strike[rows], years[rows], rate[rows], omega[rows],
                                          premium[rows], bracket, steps)
        return out
    lo = np.full(spot.shape, bracket[0])
    hi = np.full(spot.shape, bracket[1])
    with np.errstate(all="ignore"):
        valid = (np.isfinite(spot) & np.isfinite(strike) & np.isfinite(years) & np.isfinite(rate)
                 & np.isfinite(premium) & (premium > 0) & (spot > 0) & (strike > 0) & (years > 0)
                 & ((omega == 1.0) | (omega == -1.0)))
        f_lo = np_bsm_price(spot, strike, years, rate, lo, omega) - premium
        f_hi = np_bsm_price(spot, strike, years, rate, hi, omega) - premium
        found = valid & (f_lo <= 0) & (f_hi >= 0)
        for _ in range(steps):
            mid = (lo + hi) / 2.0
            below = (np_bsm_price(spot, strike, years, rate, mid, omega) - premium) < 0
            lo = np.where(below, mid, lo)
            hi = np.where(below, hi, mid)
    return np.where(found, (lo + hi) / 2.0, np.nan)


@F.pandas_udf(DoubleType())
def _implied_volatility_udf(spot: pd.Series, strike: pd.Series, years: pd.Series, rate: pd.Series,
                            omega: pd.Series, premium: pd.Series, eligible: pd.Series) -> pd.Series:
    return pd.Series(np_implied_volatility(spot, strike, years, rate, omega, premium,
                                           eligible=eligible.fillna(False).to_numpy(dtype=bool)))


def _implied_volatility(premium: str, call: bool) -> Column:
    """Implied volatility of one leg; the solver runs only where the leg is priceable.

    Python UDFs are evaluated for every row whatever the surrounding
    condition, so the condition is passed in and masks the work itself.
    """
    ok = F.expr(f"coalesce(skip_reason IS NULL AND last_price_ua IS NOT NULL AND risk_free_rate IS NOT NULL "
                f"AND {premium} > 0, false)")
    iv = _implied_volatility_udf(F.col("last_price_ua"), F.col("strike_price").cast("double"), F.col("_t"),
                                 F.col("risk_free_rate"), F.lit(1.0 if call else -1.0), F.col(premium), ok)
    return F.when(ok, iv)


def price_pairs(inputs: DataFrame, implied: bool = True) -> DataFrame:
    """Add bsm_price, Greeks and implied volatility for both legs of every pair (``_c``, ``_p``)."""
    measures = []
    for suffix, call in (("c", True), ("p", False)):
        measures += [expr.alias(f"{name}_{suffix}") for name, expr in _leg_measures(call).items()]
        if implied:
            measures.append(_implied_volatility(f"last_price_{suffix}", call).alias(f"implied_volatility_{suffix}"))
    priced = inputs.select("*", *_staged_columns(), *measures)
    return priced.select(*[c for c in priced.columns if not c.startswith("_")])


# ---------------------------------------------------------------- result shapes

PRICED_BOARD_COLUMNS = [
    "batch_id", "snapshot_date", "instrument_code_c", "instrument_code_p", "instrument_code_ua", "ticker_ua",
    "strike_price", "days_to_maturity", "last_price_ua", "last_price_c", "last_price_p", "risk_free_rate",
    "skip_reason", "volatility", "status_c", "status_p", "bsm_price_c", "bsm_price_p", "delta_c", "delta_p",
    "gamma_c", "gamma_p", "theta_c", "theta_p", "vega_c", "vega_p", "rho_c", "rho_p",
    "implied_volatility_c", "implied_volatility_p"]

PRICED_LEG_FIELDS = ["instrument_code", "ticker", "last_price", "status", "bsm_price", "delta", "gamma",
                     "theta", "vega", "rho", "implied_volatility"]
PRICED_LEG_COLUMNS = [
    "batch_id", "snapshot_date", "pair_code", "instrument_code", "type", "ticker", "instrument_code_ua",
    "ticker_ua", "strike_price", "days_to_maturity", "last_price", "last_price_ua", "status", "risk_free_rate",
    "skip_reason", "volatility", "bsm_price", "delta", "gamma", "theta", "vega", "rho", "implied_volatility"]


def priced_pairs(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, window: int | None = None,
                 rate: float | None = None, min_history: int = DEFAULT_MIN_HISTORY,
                 market: str = "all", implied: bool = True) -> DataFrame:
    """Board joined to history statistics and the rate, with measures for both legs."""
    board = options.option_board(quotes, market=market)
    # Copies of a row ask for the same date, so the snapshots need not be de-duplicated a second time.
    quoted = options.select_market(quotes, market).select(
        "instrument_code_ua", F.col("fetched_at").cast("date").alias("snapshot_date"))
    rates = None if rate is not None else bonds.risk_free_rate(bonds.zero_coupon_bonds(bond_quotes))
    inputs = pricing_inputs(board, bars, rates, window=window, rate=rate, min_history=min_history, quoted=quoted)
    return price_pairs(inputs, implied=implied)


def priced_option_board(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, **params) -> DataFrame:
    """Every call/put pair of every snapshot with moneyness, volatility, price, Greeks and IV."""
    return priced_pairs(quotes, bars, bond_quotes, **params).select(*PRICED_BOARD_COLUMNS)


def stack_priced(pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Long layout of priced pairs: one Call and one Put row, shared fields repeated."""
    def leg(suffix: str, kind: str) -> Column:
        return F.struct(F.lit(kind).alias("type"),
                        *[F.col(f"{f}_{suffix}").alias(f) for f in PRICED_LEG_FIELDS
                          if f"{f}_{suffix}" in pairs.columns])

    shared = ["batch_id", "snapshot_date", "instrument_code_ua", "ticker_ua", "strike_price",
              "days_to_maturity", "last_price_ua", "risk_free_rate", "skip_reason", "volatility"]
    shared += [c for c in (extra or []) if c not in shared]
    return pairs.select(*shared, F.col("instrument_code_c").alias("pair_code"),
                        F.inline(F.array(leg("c", "Call"), leg("p", "Put"))))


def priced_option_legs(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, **params) -> DataFrame:
    return stack_priced(priced_pairs(quotes, bars, bond_quotes, **params)).select(*PRICED_LEG_COLUMNS)


def priced_option_chain(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, tickers, **params) -> DataFrame:
    """The priced board of chosen underlyings; no value depends on other pairs, so only theirs are priced."""
    return priced_option_board(options.option_chain(quotes, tickers), bars, bond_quotes, **params)


def bsm_prices(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, window: int | None = None,
               rate: float | None = None, min_history: int = DEFAULT_MIN_HISTORY) -> DataFrame:
    pairs = priced_pairs(quotes, bars, bond_quotes, window=window, rate=rate, min_history=min_history,
                         implied=False)
    legs = stack_priced(pairs, extra=["window"])
    return legs.select("batch_id", "snapshot_date", "instrument_code", "type", "instrument_code_ua",
                       F.col("last_price_ua").alias("spot"), "strike_price", "days_to_maturity",
                       F.col("risk_free_rate").alias("rate"), "window", "skip_reason", "volatility", "bsm_price")


def option_greeks(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, window: int | None = None,
                  rate: float | None = None, min_history: int = DEFAULT_MIN_HISTORY) -> DataFrame:
    pairs = priced_pairs(quotes, bars, bond_quotes, window=window, rate=rate, min_history=min_history,
                         implied=False)
    return stack_priced(pairs).select("batch_id", "snapshot_date", "instrument_code", "type", "skip_reason",
                                      "volatility", "delta", "gamma", "theta", "vega", "rho")


def implied_volatility(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, window: int | None = None,
                       rate: float | None = None, min_history: int = DEFAULT_MIN_HISTORY) -> DataFrame:
    pairs = priced_pairs(quotes, bars, bond_quotes, window=window, rate=rate, min_history=min_history)
    return stack_priced(pairs).select("batch_id", "snapshot_date", "instrument_code", "type",
                                      F.col("last_price").alias("premium"), F.col("risk_free_rate").alias("rate"),
                                      "skip_reason", "implied_volatility")


# ---------------------------------------------------------------- volatility reports

def realized_vs_implied(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, band: float = 10,
                        days_per_year: int = 252) -> DataFrame:
    """Per snapshot and underlying, yearly historical volatility next to the mean implied one of near-money options.

    Near-money strikes lie within ``band`` percent of the underlying's last price.
    """
    legs = stack_priced(priced_pairs(quotes, bars, bond_quotes), extra=["return_stddev"])
    spot = F.col("last_price_ua")
    near = F.when(100 * F.abs(F.col("strike_price") - spot) <= band * spot, F.col("implied_volatility"))
    return legs.groupBy("batch_id", "snapshot_date", "instrument_code_ua").agg(
        F.max("return_stddev").alias("return_stddev"),
        (F.max("return_stddev") * math.sqrt(days_per_year)).alias("historical_volatility"),
        F.count(near).alias("n_options"), F.avg(near).alias("implied_volatility"))


def option_surface(quotes: DataFrame, bars: DataFrame, bond_quotes: DataFrame, width: int = 5) -> DataFrame:
    """Mean implied volatility per snapshot, underlying, expiry and moneyness, for smiles and term structures.

    ``moneyness`` is the strike in percent of the underlying's last price, to
    the nearest multiple of ``width``; 100 is at the money.
    """
    legs = stack_priced(priced_pairs(quotes, bars, bond_quotes), extra=["end_date"]).filter("implied_volatility IS NOT NULL")
    strike, spot = F.col("strike_price"), F.col("last_price_ua")
    moneyness = F.floor((200 * strike + width * spot) / (2 * width * spot)) * width
    volatility = F.col("implied_volatility")
    call, put = (F.when(F.col("type") == kind, volatility) for kind in ("Call", "Put"))
    return legs.groupBy("batch_id", "snapshot_date", "instrument_code_ua", F.col("end_date").alias("expiry"),
                        moneyness.cast("int").alias("moneyness")).agg(
        F.avg(volatility).alias("implied_volatility"), F.avg(call).alias("call_volatility"), F.avg(put).alias("put_volatility"),
        F.count(call).alias("n_calls"), F.count(put).alias("n_puts"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

HISTORICAL_VOLATILITY_SQL = f"""
    WITH bars AS ({equities.DAILY_PRICE_BARS_SQL}), last_day AS (SELECT max(date) AS d FROM bars),
    rets AS (
        SELECT ins_code, date, close_price AS close,
               CASE WHEN close_price > 0 AND lag(close_price) OVER w > 0
                    THEN ln(close_price / lag(close_price) OVER w) END AS ret
        FROM bars WHERE date IS NOT NULL AND date <= (SELECT d FROM last_day)
        WINDOW w AS (PARTITION BY ins_code ORDER BY date))
    SELECT ins_code, (SELECT d FROM last_day) AS as_of, count(*) AS n_bars, count(ret) AS n_returns,
           stddev_samp(ret) AS return_stddev, max(date) AS last_date, arg_max(close, date) AS last_close
    FROM rets GROUP BY ins_code"""

_PRICING_INPUTS_SQL = f"""
    WITH board AS ({options.OPTION_BOARD_SQL}), bars AS ({equities.DAILY_PRICE_BARS_SQL}),
    rates AS ({bonds.RISK_FREE_RATE_SQL}),
    rets AS (
        SELECT ins_code, date, CASE WHEN close_price > 0 AND lag(close_price) OVER w > 0
                                    THEN ln(close_price / lag(close_price) OVER w) END AS ret
        FROM bars WHERE date IS NOT NULL WINDOW w AS (PARTITION BY ins_code ORDER BY date)),
    req AS (SELECT DISTINCT instrument_code_ua AS ins_code, snapshot_date FROM board),
    stats AS (
        SELECT q.ins_code, q.snapshot_date, count(x.date) AS n, stddev_samp(x.ret) AS sd
        FROM req q LEFT JOIN rets x ON x.ins_code = q.ins_code AND x.date <= q.snapshot_date GROUP BY 1, 2),
    board_rates AS (
        SELECT b.snapshot_date, arg_max(r.risk_free_rate, r.snapshot_date) AS rate
        FROM (SELECT DISTINCT snapshot_date FROM board) b JOIN rates r ON r.snapshot_date <= b.snapshot_date
        GROUP BY 1),
    joined AS (
        SELECT board.*, coalesce(s.n, 0) AS n, s.sd, br.rate,
               least(30, greatest(5, floor(least(coalesce(s.n, 0), days_to_maturity) / 2))) AS win
        FROM board LEFT JOIN stats s ON s.ins_code = board.instrument_code_ua
                                     AND s.snapshot_date = board.snapshot_date
                   LEFT JOIN board_rates br ON br.snapshot_date = board.snapshot_date),
    skipped AS (
        SELECT *, CASE WHEN n < 30 THEN 'short_history' WHEN days_to_maturity < 10 THEN 'near_expiry'
                       WHEN win < 5 THEN 'small_window' WHEN sd IS NULL THEN 'no_returns'
                       WHEN sd = 0 THEN 'zero_volatility' END AS skip_reason
        FROM joined),
    vols AS (
        SELECT *, CASE WHEN skip_reason IS NULL THEN sqrt(win) * sd
                       WHEN skip_reason = 'zero_volatility' THEN 0.0 END AS volatility,
               days_to_maturity / 365.0 AS t,
               skip_reason IS NULL AND last_price_ua > 0 AND strike_price > 0 AND rate IS NOT NULL
                   AND days_to_maturity > 0 AS ok
        FROM skipped),
    legs AS (
        SELECT *, instrument_code_c AS instrument_code, 'Call' AS type, 1.0 AS w, last_price_c AS premium
        FROM vols
        UNION ALL
        SELECT *, instrument_code_p, 'Put', -1.0, last_price_p FROM vols),
    staged AS (
        SELECT *, CASE WHEN ok THEN (ln(last_price_ua / strike_price) + (rate + volatility * volatility / 2.0) * t)
                                   / (volatility * sqrt(t)) END AS d1,
               strike_price * exp(-rate * t) AS disc
        FROM legs),
    staged2 AS (SELECT *, d1 - volatility * sqrt(t) AS d2, w * d1 AS wd1 FROM staged),
    staged3 AS (SELECT *, w * d2 AS wd2 FROM staged2),
    measured AS (
        SELECT *, {duck.norm_cdf('wd1')} AS n1, {duck.norm_cdf('wd2')} AS n2,
               exp(-d1 * d1 / 2.0) / 2.506628274631 AS phi1
        FROM staged3)"""

BSM_PRICES_SQL = _PRICING_INPUTS_SQL + """
    SELECT batch_id, snapshot_date, instrument_code, type, instrument_code_ua, last_price_ua AS spot,
           strike_price, days_to_maturity, rate,
           CAST(CASE WHEN skip_reason IN ('short_history', 'near_expiry') THEN NULL ELSE win END AS INTEGER)
               AS window, skip_reason, volatility,
           CASE WHEN ok THEN w * (last_price_ua * n1 - disc * n2)
                WHEN skip_reason = 'zero_volatility' THEN 0.0 END AS bsm_price
    FROM measured"""

OPTION_GREEKS_SQL = _PRICING_INPUTS_SQL + """
    SELECT batch_id, snapshot_date, instrument_code, type, skip_reason, volatility,
           CASE WHEN ok THEN w * n1 END AS delta,
           CASE WHEN ok THEN phi1 / (last_price_ua * volatility * sqrt(t)) END AS gamma,
           CASE WHEN ok THEN -last_price_ua * phi1 * volatility / (2.0 * sqrt(t)) - w * rate * disc * n2 END
               AS theta,
           CASE WHEN ok THEN last_price_ua * sqrt(t) * phi1 END AS vega,
           CASE WHEN ok THEN w * t * disc * n2 END AS rho
    FROM measured"""


def _price_at_sql(sigma: str) -> str:
    d1 = f"((ln(last_price_ua / strike_price) + (rate + {sigma} * {sigma} / 2.0) * t) / ({sigma} * sqrt(t)))"
    d2 = f"({d1} - {sigma} * sqrt(t))"
    return (f"(w * (last_price_ua * {duck.norm_cdf(f'(w * {d1})')} - "
            f"strike_price * exp(-rate * t) * {duck.norm_cdf(f'(w * {d2})')}))")


IMPLIED_VOLATILITY_SQL = _PRICING_INPUTS_SQL.replace("WITH board AS", "WITH RECURSIVE board AS", 1) + f""",
    cand AS (
        SELECT batch_id, instrument_code, last_price_ua, strike_price, t, rate, w, premium FROM legs
        WHERE skip_reason IS NULL AND last_price_ua > 0 AND strike_price > 0 AND rate IS NOT NULL
          AND premium > 0 AND t > 0),
    bracketed AS (
        SELECT * FROM (SELECT *, {_price_at_sql('CAST(1e-6 AS DOUBLE)')} - premium AS f_lo, {_price_at_sql('CAST(5.0 AS DOUBLE)')} - premium AS f_hi
                       FROM cand) WHERE f_lo <= 0 AND f_hi >= 0),
    bisect AS (
        SELECT *, CAST(1e-6 AS DOUBLE) AS lo, CAST(5.0 AS DOUBLE) AS hi, 0 AS step FROM bracketed
        UNION ALL
        SELECT * REPLACE (
            CASE WHEN {_price_at_sql('((lo + hi) / 2.0)')} - premium < 0 THEN (lo + hi) / 2.0 ELSE lo END AS lo,
            CASE WHEN {_price_at_sql('((lo + hi) / 2.0)')} - premium < 0 THEN hi ELSE (lo + hi) / 2.0 END AS hi,
            step + 1 AS step)
        FROM bisect WHERE step < {IV_STEPS}),
    solved AS (SELECT batch_id, instrument_code, (lo + hi) / 2.0 AS iv FROM bisect WHERE step = {IV_STEPS})
    SELECT l.batch_id, l.snapshot_date, l.instrument_code, l.type, l.premium, l.rate, l.skip_reason,
           s.iv AS implied_volatility
    FROM legs l LEFT JOIN solved s ON s.batch_id = l.batch_id AND s.instrument_code = l.instrument_code"""

_SOLVED_SQL = IMPLIED_VOLATILITY_SQL[:IMPLIED_VOLATILITY_SQL.rindex("SELECT l.batch_id")]

PRICED_OPTION_LEGS_SQL = _SOLVED_SQL + """
    SELECT m.batch_id, m.snapshot_date, m.instrument_code_c AS pair_code, m.instrument_code, m.type,
           CASE WHEN m.type = 'Call' THEN m.ticker_c ELSE m.ticker_p END AS ticker, m.instrument_code_ua,
           m.ticker_ua, m.strike_price, m.days_to_maturity, m.premium AS last_price, m.last_price_ua,
           CASE WHEN m.type = 'Call' THEN m.status_c ELSE m.status_p END AS status,
           m.rate AS risk_free_rate, m.skip_reason, m.volatility,
           CASE WHEN ok THEN w * (last_price_ua * n1 - disc * n2)
                WHEN skip_reason = 'zero_volatility' THEN 0.0 END AS bsm_price,
           CASE WHEN ok THEN w * n1 END AS delta,
           CASE WHEN ok THEN phi1 / (last_price_ua * volatility * sqrt(t)) END AS gamma,
           CASE WHEN ok THEN -last_price_ua * phi1 * volatility / (2.0 * sqrt(t)) - w * rate * disc * n2 END
               AS theta,
           CASE WHEN ok THEN last_price_ua * sqrt(t) * phi1 END AS vega,
           CASE WHEN ok THEN w * t * disc * n2 END AS rho,
           s.iv AS implied_volatility
    FROM measured m LEFT JOIN solved s ON s.batch_id = m.batch_id AND s.instrument_code = m.instrument_code"""

_SOLVED_LEGS_SQL = _SOLVED_SQL + """,
    solved_legs AS (
        SELECT l.*, s.iv FROM legs l LEFT JOIN solved s ON s.batch_id = l.batch_id AND s.instrument_code = l.instrument_code)"""

REALIZED_VS_IMPLIED_SQL = _SOLVED_LEGS_SQL + """
    SELECT batch_id, snapshot_date, instrument_code_ua, max(sd) AS return_stddev,
           max(sd) * sqrt(252) AS historical_volatility,
           count(iv) FILTER (100 * abs(strike_price - last_price_ua) <= 10 * last_price_ua) AS n_options,
           avg(iv) FILTER (100 * abs(strike_price - last_price_ua) <= 10 * last_price_ua) AS implied_volatility
    FROM solved_legs GROUP BY 1, 2, 3"""

OPTION_SURFACE_SQL = _SOLVED_LEGS_SQL + """
    SELECT batch_id, snapshot_date, instrument_code_ua, end_date AS expiry,
           CAST(5 * floor(100 * strike_price / last_price_ua / 5 + 0.5) AS INTEGER) AS moneyness,
           avg(iv) AS implied_volatility, avg(iv) FILTER (type = 'Call') AS call_volatility,
           avg(iv) FILTER (type = 'Put') AS put_volatility, count(*) FILTER (type = 'Call') AS n_calls,
           count(*) FILTER (type = 'Put') AS n_puts
    FROM solved_legs WHERE iv IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
