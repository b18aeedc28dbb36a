import math

import numpy as np
import pytest

from sarraf.operators import pricing

INPUT = ("last_price_ua double, strike_price long, days_to_maturity long, risk_free_rate double, "
         "volatility double, skip_reason string, last_price_c double, last_price_p double")


def _priced(spark, rows):
    return pricing.price_pairs(spark.createDataFrame(rows, INPUT)).collect()


def _bs(S, K, t, r, s, call):
    d1 = (math.log(S / K) + (r + s * s / 2) * t) / (s * math.sqrt(t))
    d2 = d1 - s * math.sqrt(t)
    N = lambda x: 0.5 * math.erfc(-x / math.sqrt(2))
    if call:
        return S * N(d1) - K * math.exp(-r * t) * N(d2)
    return K * math.exp(-r * t) * N(-d2) - S * N(-d1)


def test_prices_parity_and_greeks(spark):
    rows = [(1000.0, 900, 60, 0.3, 0.4, None, 150.0, 20.0),
            (1000.0, 1100, 200, 0.25, 0.15, None, 40.0, 60.0),
            (50.0, 80, 15, 0.35, 0.9, None, 1.0, 25.0)]
    for (S, K, D, r, s, _, _, _), got in zip(rows, _priced(spark, rows)):
        t = D / 365
        assert got.bsm_price_c == pytest.approx(_bs(S, K, t, r, s, True), rel=1e-12)
        assert got.bsm_price_p == pytest.approx(_bs(S, K, t, r, s, False), rel=1e-12, abs=1e-12)
        assert got.bsm_price_c - got.bsm_price_p == pytest.approx(S - K * math.exp(-r * t), rel=1e-12)
        assert got.delta_c - got.delta_p == pytest.approx(1.0, abs=1e-15)
        assert got.gamma_c == got.gamma_p and got.vega_c == got.vega_p
        h = 1e-4
        dS = (_bs(S + h, K, t, r, s, True) - _bs(S - h, K, t, r, s, True)) / (2 * h)
        assert got.delta_c == pytest.approx(dS, rel=1e-6)
        dv = (_bs(S, K, t, r, s + h, True) - _bs(S, K, t, r, s - h, True)) / (2 * h)
        assert got.vega_c == pytest.approx(dv, rel=1e-6)
        dr = (_bs(S, K, t, r + h, s, False) - _bs(S, K, t, r - h, s, False)) / (2 * h)
        assert got.rho_p == pytest.approx(dr, rel=1e-6)
        ht = t * 1e-5
        dt = (_bs(S, K, t + ht, r, s, True) - _bs(S, K, t - ht, r, s, True)) / (2 * ht)
        assert got.theta_c == pytest.approx(-dt, rel=1e-6)


def test_implied_volatility_reprices_premium(spark):
    rows = [(1000.0, 900, 60, 0.3, 0.4, None, 150.0, 20.0),
            (1000.0, 1100, 200, 0.25, 0.15, None, 80.0, 60.0)]
    for (S, K, D, r, _, _, pc, pp), got in zip(rows, _priced(spark, rows)):
        t = D / 365
        for iv, premium, call in ((got.implied_volatility_c, pc, True), (got.implied_volatility_p, pp, False)):
            assert iv is not None and 1e-6 <= iv <= 5
            assert _bs(S, K, t, r, iv, call) == pytest.approx(premium, abs=1e-6)


def test_skips_and_missing_inputs(spark):
    rows = [(1000.0, 900, 60, 0.3, 0.0, "zero_volatility", 150.0, 20.0),
            (1000.0, 900, 5, 0.3, None, "near_expiry", 150.0, 20.0),
            (None, 900, 60, 0.3, 0.4, None, 150.0, 20.0),
            (1000.0, 900, 60, None, 0.4, None, 150.0, 20.0),
            (1000.0, 900, 60, 0.3, 0.4, None, 0.0, None),
            (1000.0, 900, 60, 0.3, 0.4, None, 1.0, 1e9)]
    got = _priced(spark, rows)
    assert (got[0].bsm_price_c, got[0].bsm_price_p, got[0].delta_c, got[0].implied_volatility_c) == (0.0, 0.0, None, None)
    assert got[1].bsm_price_c is None and got[1].gamma_c is None
    assert got[2].bsm_price_c is None and got[2].implied_volatility_p is None
    assert got[3].bsm_price_p is None and got[3].theta_c is None
    assert got[4].implied_volatility_c is None and got[4].implied_volatility_p is None
    # no sigma in the bracket reproduces a premium below intrinsic value or above the spot
    assert got[5].implied_volatility_c is None and got[5].implied_volatility_p is None


def test_numpy_solver_brackets():
    iv = pricing.np_implied_volatility([100.0, 100.0], [100.0, 100.0], [0.5, 0.5], [0.2, 0.2], [1.0, -1.0],
                                       [10.0, np.nan])
    assert 0 < iv[0] < 5 and np.isnan(iv[1])
