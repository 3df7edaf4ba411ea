"""Byte-width limits on UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_continuation(byte_hex: Column) -> Column:
    # A UTF-8 continuation byte is 10xxxxxx, i.e. 0x80-0xBF: hex digit 8, 9, A or B first.
    return F.substring(byte_hex, 1, 1).isin("8", "9", "A", "B")


def truncate_utf8_bytes(c, max_bytes: int) -> Column:
    """Cut text to its longest prefix of at most ``max_bytes`` UTF-8 bytes that ends on a whole character.

    A character is at most four bytes long, so the cut point is ``max_bytes`` minus the number of
    continuation bytes found just after it (at most three).
    """
    c = F.col(c) if isinstance(c, str) else c
    b = c.cast("binary")

    def byte_at(pos: int) -> Column:
        return F.hex(F.substring(b, pos, 1))

    n = max_bytes
    cut = (
        F.when(~_is_continuation(byte_at(n + 1)), F.lit(n))
        .when(~_is_continuation(byte_at(n)), F.lit(n - 1))
        .when(~_is_continuation(byte_at(n - 1)), F.lit(n - 2))
        .otherwise(F.lit(n - 3))
    )
    return F.when(F.octet_length(c) <= n, c).otherwise(F.decode(F.substring(b, F.lit(1), cut), "UTF-8"))
