"""Strict parsing of numeric text fields.

Spark's own casts are lenient (``'1.5'`` or ``' 7 '`` become integers, ``'1d'``
and ``'inf'`` become doubles), so every field is first matched against the
exact grammar and only then cast; ``try_cast`` turns 64-bit overflow into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.text import col_of

# Base-10 integer, optional sign, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Decimal number with optional fraction and exponent: 7.5, 63, 6.3e+01, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int64(text) -> Column:
    """The field as a bigint, or null when it is not a base-10 64-bit integer."""
    c = col_of(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_finite_double(text) -> Column:
    """The field as a finite double, or null (NaN, infinities and overflow are null)."""
    c = col_of(text)
    d = c.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(c.rlike(DECIMAL_PATTERN) & finite, d)


def utc_hour(instant: str) -> "F.Column":
    """The UTC hour that a timestamp lies in, whatever the session's time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.unix_micros(instant) - F.pmod(F.unix_micros(instant), hour))
