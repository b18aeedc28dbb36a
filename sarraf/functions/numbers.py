"""Parsing of numbers as the exchange grids print them.

Amounts use ``,`` for thousands and ``/`` as the decimal mark (``1,234/56``),
sukuk grids add a ``B`` suffix, and percents end in ``%``.  Digits may be
Persian or Arabic-Indic.  Anything that is not a plain number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sarraf.functions.text import ascii_digits, light_text

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_INTEGER = r"^[0-9]+$"


def _as_double(s: Column) -> Column:
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def amount(c: Column, drop: str = ",") -> Column:
    """``1,234/56`` -> 1234.56.  ``drop`` lists characters removed first."""
    s = F.translate(ascii_digits(c), drop, "")
    s = F.trim(F.translate(s, "/", "."))
    return _as_double(s)


def integer(c: Column) -> Column:
    """Grid integer: digits to ASCII, ``,`` removed, then digits only."""
    s = F.translate(ascii_digits(c), ",", "")
    s = F.trim(F.regexp_replace(s, r"(?U)\s+", " "))
    return F.when(s.rlike(_INTEGER), s.try_cast("long"))


def percent(c: Column) -> Column:
    """``18%`` -> 18.0, unscaled; ``/`` is not a decimal mark here (``18/5%`` is null)."""
    s = F.trim(F.translate(light_text(c), "%", ""))
    return _as_double(s)


def yield_fraction(c: Column) -> Column:
    """``33/72%`` -> 0.3372: percent with ``/`` as the decimal mark, divided by 100."""
    s = F.trim(F.translate(F.translate(ascii_digits(c), "%", ""), "/", "."))
    return _as_double(s) / 100.0
