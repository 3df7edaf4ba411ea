"""Strict text-to-number parsing.

Spark's own casts trim whitespace and accept forms the loads must reject, so each parser first
checks the exact text shape with an anchored pattern (``\\z`` so that a trailing newline does not
match) and only then casts; ``try_cast`` turns out-of-range values into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.specs import PLAY_PAGE

DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page="page") -> Column:
    """A play is an event whose page is exactly ``NextSong`` (case and spaces matter)."""
    return _col(page) == F.lit(PLAY_PAGE)


def digits_int(c="userId", to: str = "int") -> Column:
    """Text of one or more ASCII digits as an integer, else NULL (the listener id rule)."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast(to))


def signed_int(c, to: str = "int") -> Column:
    """Optionally signed ASCII digits, no surrounding spaces, in range; else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast(to))


def trimmed_signed_int(c, to: str = "int") -> Column:
    """Optionally signed ASCII digits after trimming outer spaces; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(to))


def decimal_double(c) -> Column:
    """A decimal number, optionally with an exponent, read to the nearest double; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def truncate_toward_zero(c, to: str = "decimal(18,0)") -> Column:
    """Drop the fraction (-23.9 -> -23, 218.93 -> 218), as a bulk load into numeric(18,0) does."""
    c = _col(c)
    return F.when(c.isNotNull(), F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))).cast(to)
