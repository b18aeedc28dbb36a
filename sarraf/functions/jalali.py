"""Solar Hijri (Jalali) calendar arithmetic as native Spark expressions.

The conversion uses the 33-year arithmetic cycle: months 1-6 have 31 days,
months 7-11 have 30, and month 12 has 29 days, or 30 when
``(25 * year + 11) mod 33 < 8``.  Day numbers count from a fixed epoch so
that conversion is pure integer arithmetic on ``unix_date`` and stays inside
whole-stage code generation.  1404-01-01 is 2025-03-21.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between day zero of the arithmetic Solar Hijri count and 1970-01-01.
EPOCH_OFFSET = 492268

# The formulas are written as SQL text and parsed once on the JVM: they use
# their arguments many times, and building them call by call from Python
# would cost one gateway round trip per node.


def _sql(c: str) -> str:
    """A column name becomes a quoted identifier; other text is taken as an SQL expression."""
    import re

    return f"`{c}`" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", c) else f"({c})"


def _year_start_sql(y: str) -> str:
    return f"(365 * (({y}) - 1) + floor((8 * ({y}) + 21) / 33))"


def _month_start_sql(m: str) -> str:
    return f"(CASE WHEN ({m}) <= 7 THEN 31 * (({m}) - 1) ELSE 30 * (({m}) - 1) + 6 END)"


def _valid_sql(y: str, m: str, d: str) -> str:
    length = (f"CASE WHEN {m} <= 6 THEN 31 WHEN {m} <= 11 THEN 30 "
              f"WHEN pmod(25 * {y} + 11, 33) < 8 THEN 30 ELSE 29 END")
    return f"({y} >= 1 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {length})"


def to_gregorian_sql(y: str, m: str, d: str) -> str:
    """SQL: Jalali integer year, month, day expressions to a date; null when invalid."""
    days = f"{_year_start_sql(y)} + {_month_start_sql(m)} + ({d}) - 1 - {EPOCH_OFFSET}"
    return f"CASE WHEN {_valid_sql(y, m, d)} THEN date_from_unix_date(CAST({days} AS INT)) END"


def to_gregorian(y: str, m: str, d: str) -> Column:
    """Jalali year, month, day (column names or SQL integer expressions) to a date; null when invalid."""
    return F.expr(to_gregorian_sql(_sql(y), _sql(m), _sql(d)))


def parts_sql(date: str) -> tuple[str, str, str]:
    """SQL for Jalali (year, month, day) of a date expression."""
    n = f"(unix_date({date}) + {EPOCH_OFFSET})"
    y = f"(CAST(floor((33 * {n} + 3) / 12053) AS INT) + 1)"
    k = f"({n} - {_year_start_sql(y)})"
    m = f"(CAST(CASE WHEN {k} < 186 THEN floor({k} / 31) ELSE floor(({k} - 6) / 30) END AS INT) + 1)"
    d = f"(CAST({k} - {_month_start_sql(m)} + 1 AS INT))"
    return y, m, d


def parts(date: str) -> tuple[Column, Column, Column]:
    """Jalali (year, month, day) integer columns of a date column name or SQL expression."""
    return tuple(F.expr(p) for p in parts_sql(_sql(date)))


def to_text_sql(date: str) -> str:
    y, m, d = parts_sql(date)
    return f"CASE WHEN {date} IS NOT NULL THEN format_string('%04d-%02d-%02d', {y}, {m}, {d}) END"


def to_text(date: str) -> Column:
    """Zero-padded ``yyyy-MM-dd`` Jalali text of a date column name or SQL expression; null with the date."""
    return F.expr(to_text_sql(_sql(date)))


def parse_text_sql(text: str) -> str:
    from sarraf.functions.text import ascii_digits_sql

    groups = f"regexp_extract_all({ascii_digits_sql(text)}, '([0-9]+)', 1)"
    y, m, d = (f"try_cast(try_element_at({groups}, {i}) AS INT)" for i in (1, 2, 3))
    return to_gregorian_sql(y, m, d)


def parse_text(text: str) -> Column:
    """Jalali text to a date from its first three digit groups.

    Persian and Arabic-Indic digits count as digits, so ``1403/12/30``,
    ``۱۴۰۳-۱۲-۳۰`` and ``1403/12/30 10:00`` all read as 1403-12-30.
    Impossible dates (1404-07-31) and text with fewer than three groups give null.
    ``text`` is a column name or an SQL expression.
    """
    return F.expr(parse_text_sql(_sql(text)))


def yyyymmdd_to_date(value: Column) -> Column:
    """``yyyyMMdd`` integers (or text) to a date; invalid values give null."""
    return F.try_to_date(value.cast("string"), "yyyyMMdd")


# Plain-Python twins for parameters (date bounds) and for tests.

def _py_year_start(y: int) -> int:
    return 365 * (y - 1) + (8 * y + 21) // 33


def _py_month_start(m: int) -> int:
    return 31 * (m - 1) if m <= 7 else 30 * (m - 1) + 6


def py_month_length(y: int, m: int) -> int:
    if m <= 6:
        return 31
    if m <= 11:
        return 30
    return 30 if (25 * y + 11) % 33 < 8 else 29


def py_to_gregorian(y: int, m: int, d: int) -> _dt.date:
    if not (y >= 1 and 1 <= m <= 12 and 1 <= d <= py_month_length(y, m)):
        raise ValueError(f"not a Jalali date: {y}-{m}-{d}")
    days = _py_year_start(y) + _py_month_start(m) + d - 1 - EPOCH_OFFSET
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=days)


def py_from_gregorian(date: _dt.date) -> tuple[int, int, int]:
    n = (date - _dt.date(1970, 1, 1)).days + EPOCH_OFFSET
    y = 1 + (33 * n + 3) // 12053
    k = n - _py_year_start(y)
    m = k // 31 + 1 if k < 186 else (k - 6) // 30 + 1
    return y, m, k - _py_month_start(m) + 1


def py_parse(text: str | None) -> _dt.date | None:
    """Jalali text (any separator, Persian digits allowed) to a date; None when missing."""
    import re

    from sarraf.functions.text import py_ascii_digits

    if text is None:
        return None
    groups = re.findall(r"\d+", py_ascii_digits(str(text)), flags=re.ASCII)
    if len(groups) < 3:
        raise ValueError(f"not a Jalali date: {text!r}")
    return py_to_gregorian(int(groups[0]), int(groups[1]), int(groups[2]))


def with_twins(df, twins: dict[str, str], order: list[str] | None = None):
    """Add Jalali text twins of existing date columns: ``{date_column: twin_column}``.

    The twin refers to the date by column, so the date's own (possibly
    costly) expression is computed once and the twin stays small enough for
    code generation.  ``order`` gives the final column order.
    """
    out = df.withColumns({twin: to_text(date) for date, twin in twins.items()})
    return out.select(*order) if order else out
