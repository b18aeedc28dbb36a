"""Standard normal density and distribution function.

Spark has no ``erf``, so the CDF uses Hart's 1968 double-precision
approximation as published in G. West, "Better approximations to cumulative
normal functions" (2005).  With ``z = |x|`` and tail ``c``, ``N(x) = 1 - c``
for ``x > 0`` and ``c`` otherwise; the largest absolute error against
``erfc`` is about 2e-16.  Both a Column form (JVM, code-generated) and a NumPy
form (for vectorised root finding) are given; they evaluate the same formula.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation for |x| < 7.07106781186547; coefficients from the highest power down.
HART_P = (0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
          112.079291497871, 221.213596169931, 220.206867912376)
HART_Q = (0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
          296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
# Boundary between the rational and the continued-fraction branch, and where the tail becomes 0.
HART_SPLIT = 7.07106781186547
HART_CUTOFF = 37.0
SQRT_2PI = 2.506628274631


def _horner(z, coefficients):
    acc = coefficients[0] * z + coefficients[1]
    for c in coefficients[2:]:
        acc = acc * z + c
    return acc


def _continued_fraction(z):
    acc = z + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        acc = z + k / acc
    return acc


def _horner_sql(z: str, coefficients) -> str:
    acc = f"({coefficients[0]!r} * {z} + {coefficients[1]!r})"
    for c in coefficients[2:]:
        acc = f"({acc} * {z} + {c!r})"
    return acc


def _continued_fraction_sql(z: str) -> str:
    acc = f"({z} + 0.65)"
    for k in (4.0, 3.0, 2.0, 1.0):
        acc = f"({z} + {k!r} / {acc})"
    return acc


def tail_sql(z: str) -> str:
    """SQL for the upper tail ``1 - N(z)`` of a non-negative expression ``z`` (a column name is best)."""
    e = f"exp(-{z} * {z} / 2.0)"
    return (f"CASE WHEN {z} < {HART_SPLIT!r} THEN {e} * {_horner_sql(z, HART_P)} / {_horner_sql(z, HART_Q)} "
            f"WHEN {z} <= {HART_CUTOFF!r} THEN {e} / ({_continued_fraction_sql(z)} * {SQRT_2PI!r}) "
            f"ELSE 0.0D END")


def tail(z: str) -> Column:
    """Upper tail of the column or SQL expression ``z`` (non-negative)."""
    return F.expr(tail_sql(z))


def cdf_from_tail_sql(x: str, c: str) -> str:
    """N(x) given ``c = tail(|x|)``; lets N(x) and N(-x) share one tail."""
    return f"(CASE WHEN {x} > 0 THEN 1.0D - {c} ELSE {c} END)"


def cdf(x: str) -> Column:
    return F.expr(cdf_from_tail_sql(f"({x})", tail_sql(f"abs({x})")))


def pdf_sql(x: str) -> str:
    return f"(exp(-({x}) * ({x}) / 2.0D) / {SQRT_2PI!r})"


def np_cdf(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype="float64")
    z = np.abs(x)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        e = np.exp(-z * z / 2.0)
        near = e * _horner(z, HART_P) / _horner(z, HART_Q)
        far = e / (_continued_fraction(z) * SQRT_2PI)
    c = np.where(z < HART_SPLIT, near, np.where(z <= HART_CUTOFF, far, 0.0))
    return np.where(x > 0, 1.0 - c, c)


def py_cdf(x: float) -> float:
    return float(np_cdf(np.array([x]))[0])


def py_pdf(x: float) -> float:
    return math.exp(-x * x / 2.0) / SQRT_2PI
