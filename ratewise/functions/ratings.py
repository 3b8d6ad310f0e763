"""Rating text parsing.

Raw ratings arrive as free text ('5', ' 4', '4.5', '2.', 'five', 'NaN', ...). A rating is
numeric when, after trimming ASCII white space, it is an ASCII decimal number: an optional
sign, at least one digit with at most one point before, between or after the digits, and an
optional exponent. Everything else -- including NaN, Infinity, full-width digits, a lone point
and empty text -- parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_SPACE = r"[ \t\n\r\x0B\x0C]"

# Whole-text match of an ASCII decimal number surrounded by optional ASCII white space.
# \z (not $) so that a trailing Unicode line separator cannot slip through.
DECIMAL_TEXT = r"\A" + ASCII_SPACE + r"*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + ASCII_SPACE + r"*\z"

PLAIN_DIGITS = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9")

# Ids that are empty or all white space, of any script.
BLANK_TEXT = r"(?U)\A\s*\z"

# Star ratings are valid between these bounds, inclusive.
MIN_STARS = 1.0
MAX_STARS = 5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(c: Column | str) -> Column:
    """Numeric value of a rating text as DOUBLE, or NULL when it is not a decimal number."""
    text = _col(c)
    # No match extracts '', which try_cast turns into NULL: the pattern runs once per row.
    value = F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")
    # A huge exponent overflows to +-Infinity; such text is not a usable number.
    general = F.when(F.abs(value) < F.lit(float("inf")), value)
    # Plain one-digit star ratings are most rows; they skip the pattern.
    return F.when(text.isin(*PLAIN_DIGITS), text.try_cast("double")).otherwise(general)


def valid_star(value: Column | str) -> Column:
    """True when a parsed rating lies in 1..5 (NULL stays not valid)."""
    v = _col(value)
    return F.coalesce(v.between(MIN_STARS, MAX_STARS), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True when a text is NULL, empty or only white space, of any script."""
    x = _col(c)
    return x.isNull() | x.rlike(BLANK_TEXT)
