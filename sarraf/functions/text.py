"""Text cleaning profiles for Persian market data, as native Spark expressions.

Feeds mix Arabic letter forms with Persian ones, carry zero-width
non-joiners (U+200C), Persian or Arabic-Indic digits and stray white space.
Three profiles are used across feeds:

* ``grid``: null becomes empty, U+200C removed, both digit sets to ASCII,
  white space collapsed and trimmed (HTML grid cells).
* ``light``: Persian digits to ASCII, white space collapsed and trimmed, null kept.
* ``letters``: Arabic Yeh (U+064A) and Alef Maksura (U+0649) become Persian
  Yeh (U+06CC), Arabic Kaf (U+0643) becomes Keheh (U+06A9); null kept.

``ticker_key`` is the form used to compare tickers and names in joins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persian digits U+06F0..U+06F9 and Arabic-Indic digits U+0660..U+0669, zero to nine.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"
ZWNJ = "\u200c"
# Arabic letter forms and their Persian replacements: Yeh, Alef Maksura -> Persian Yeh; Kaf -> Keheh.
ARABIC_LETTERS = "\u064a\u0649\u0643"
PERSIAN_LETTERS = "\u06cc\u06cc\u06a9"

_WHITESPACE_RUN = r"(?U)\s+"


def _collapse_trim(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, _WHITESPACE_RUN, " "))


def ascii_digits(c: Column) -> Column:
    """Persian and Arabic-Indic digits to ASCII; everything else unchanged."""
    return F.translate(c, PERSIAN_DIGITS + ARABIC_INDIC_DIGITS, ASCII_DIGITS * 2)


def ascii_digits_sql(c: str) -> str:
    return f"translate({c}, '{PERSIAN_DIGITS + ARABIC_INDIC_DIGITS}', '{ASCII_DIGITS * 2}')"


def grid_text(c: Column) -> Column:
    return _collapse_trim(F.translate(F.coalesce(c, F.lit("")),
                                      PERSIAN_DIGITS + ARABIC_INDIC_DIGITS + ZWNJ,
                                      ASCII_DIGITS * 2))


def light_text(c: Column) -> Column:
    return _collapse_trim(F.translate(c, PERSIAN_DIGITS, ASCII_DIGITS))


def letters_text(c: Column) -> Column:
    return F.translate(c, ARABIC_LETTERS, PERSIAN_LETTERS)


def ticker_key(c: Column) -> Column:
    """Letters profile, U+200C removed, white space collapsed and trimmed; null kept."""
    return _collapse_trim(F.translate(c, ARABIC_LETTERS + ZWNJ, PERSIAN_LETTERS))


def profile(c: Column, name: str) -> Column:
    return {"grid": grid_text, "light": light_text, "letters": letters_text,
            "key": ticker_key}[name](c)


# Plain-Python twins, used for parameters such as lists of tickers.

_PY_DIGITS = str.maketrans(PERSIAN_DIGITS + ARABIC_INDIC_DIGITS, ASCII_DIGITS * 2)
_PY_KEY = str.maketrans({**{a: p for a, p in zip(ARABIC_LETTERS, PERSIAN_LETTERS)}, ZWNJ: None})


def py_ascii_digits(s: str) -> str:
    return s.translate(_PY_DIGITS)


def py_ticker_key(s: str | None) -> str | None:
    if s is None:
        return None
    return re.sub(r"\s+", " ", s.translate(_PY_KEY)).strip(" ")
