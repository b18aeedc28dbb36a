"""DuckDB expression builders for the reference SQL that tests compare queries against.

They state the same calendar, text and number rules in DuckDB's dialect, so
a query's result can be checked against an independent engine.
"""

from __future__ import annotations

from sarraf.functions.jalali import EPOCH_OFFSET
from sarraf.functions.text import ARABIC_INDIC_DIGITS, ARABIC_LETTERS, ASCII_DIGITS, PERSIAN_DIGITS, \
    PERSIAN_LETTERS, ZWNJ

# Unicode White_Space characters, as a regular-expression class.
WHITESPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WHITESPACE}', ' ', 'g'), ' ')"


def ascii_digits(x: str) -> str:
    return f"translate({x}, '{PERSIAN_DIGITS}{ARABIC_INDIC_DIGITS}', '{ASCII_DIGITS * 2}')"


def grid_text(x: str) -> str:
    return collapse(f"translate(coalesce({x}, ''), '{PERSIAN_DIGITS}{ARABIC_INDIC_DIGITS}{ZWNJ}', "
                    f"'{ASCII_DIGITS * 2}')")


def ticker_key(x: str) -> str:
    return collapse(f"translate({x}, '{ARABIC_LETTERS}{ZWNJ}', '{PERSIAN_LETTERS}')")


def yyyymmdd(x: str) -> str:
    return f"CAST(try_strptime(CAST({x} AS VARCHAR), '%Y%m%d') AS DATE)"


def _year_start(y: str) -> str:
    return f"(365 * (({y}) - 1) + (8 * ({y}) + 21) // 33)"


def _month_start(m: str) -> str:
    return f"(CASE WHEN ({m}) <= 7 THEN 31 * (({m}) - 1) ELSE 30 * (({m}) - 1) + 6 END)"


def jalali_text(d: str) -> str:
    n = f"(CAST(({d}) - DATE '1970-01-01' AS BIGINT) + {EPOCH_OFFSET})"
    y = f"((33 * {n} + 3) // 12053 + 1)"
    k = f"({n} - {_year_start(y)})"
    m = f"(CASE WHEN {k} < 186 THEN {k} // 31 + 1 ELSE ({k} - 6) // 30 + 1 END)"
    day = f"({k} - {_month_start(m)} + 1)"
    return f"CASE WHEN ({d}) IS NOT NULL THEN printf('%04d-%02d-%02d', {y}, {m}, {day}) END"


def jalali_date(y: str, m: str, d: str) -> str:
    length = (f"CASE WHEN {m} <= 6 THEN 31 WHEN {m} <= 11 THEN 30 "
              f"WHEN (25 * {y} + 11) % 33 < 8 THEN 30 ELSE 29 END")
    valid = f"{y} >= 1 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {length}"
    days = f"{_year_start(y)} + {_month_start(m)} + {d} - 1 - {EPOCH_OFFSET}"
    return f"CASE WHEN {valid} THEN DATE '1970-01-01' + CAST({days} AS INTEGER) END"


def parse_jalali(x: str) -> str:
    g = f"regexp_extract_all({ascii_digits(x)}, '[0-9]+')"
    y, m, d = (f"TRY_CAST({g}[{i}] AS INTEGER)" for i in (1, 2, 3))
    return jalali_date(y, m, d)


def number(x: str) -> str:
    """Plain decimal text to DOUBLE, else null."""
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


def amount(x: str, drop: str = ",") -> str:
    s = ascii_digits(x)
    for ch in drop:
        s = f"replace({s}, '{ch}', '')"
    return number(f"trim(replace({s}, '/', '.'), ' ')")


def norm_cdf(x: str) -> str:
    """N(x) by the same Hart approximation as :mod:`sarraf.functions.normal`; ``x`` should be a column name."""
    from sarraf.functions.normal import HART_CUTOFF, HART_P, HART_Q, HART_SPLIT, SQRT_2PI

    z = f"abs({x})"

    def horner(coefficients):
        acc = f"({coefficients[0]!r} * {z} + {coefficients[1]!r})"
        for c in coefficients[2:]:
            acc = f"({acc} * {z} + {c!r})"
        return acc

    frac = f"({z} + 0.65)"
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = f"({z} + {k!r} / {frac})"
    e = f"exp(-{z} * {z} / 2.0)"
    tail = (f"(CASE WHEN {z} < {HART_SPLIT!r} THEN {e} * {horner(HART_P)} / {horner(HART_Q)} "
            f"WHEN {z} <= {HART_CUTOFF!r} THEN {e} / ({frac} * {SQRT_2PI!r}) ELSE 0.0 END)")
    return f"(CASE WHEN {x} > 0 THEN 1.0 - {tail} ELSE {tail} END)"
