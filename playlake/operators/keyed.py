"""Keyed query tables from compact CSV event rows: last write wins per key.

Rows are applied in (src_file, row_no) order; a row whose integer key field does not parse
(optionally signed ASCII digits after trimming outer spaces) is left out of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.parsing import decimal_double, trimmed_signed_int
from playlake.operators import merge

APPLY_ORDER = ["src_file", "row_no"]

# name -> (key columns, clustering columns, value columns)
TABLES = {
    "plays_by_session": (["session_id", "item_in_session"], ["item_in_session"], ["artist", "song", "length"]),
    "plays_by_user_session": (["user_id", "session_id", "item_in_session"], ["item_in_session"],
                              ["artist", "song", "first_name", "last_name"]),
    "listeners_by_song": (["song", "user_id"], ["user_id"], ["first_name", "last_name"]),
}
PARTITION_KEYS = {
    "plays_by_session": ["session_id"],
    "plays_by_user_session": ["user_id", "session_id"],
    "listeners_by_song": ["song"],
}


def parsed_compact(compact: DataFrame) -> DataFrame:
    """Compact rows with parsed integer keys and renamed value columns."""
    return compact.select(
        "src_file", "row_no",
        trimmed_signed_int("sessionId").alias("session_id"),
        trimmed_signed_int("itemInSession").alias("item_in_session"),
        trimmed_signed_int("userId").alias("user_id"),
        "artist", "song",
        decimal_double("length").alias("length"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def eligible_condition(table: str):
    """Every key field parsed, and for the song table a non-empty song."""
    key, _, _ = TABLES[table]
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    if table == "listeners_by_song":
        cond = cond & (F.col("song") != F.lit(""))
    return cond


def left_out_count(parsed: DataFrame, table: str):
    """An aggregate column: rows that cannot enter ``table`` because a key does not parse."""
    return F.count_if(~eligible_condition(table)).alias(f"{table}_left_out")


def keyed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The table's rows: the last eligible row per key in apply order, with that order's columns."""
    return merge.last_per_key(eligible_rows(parsed, table), TABLES[table][0], APPLY_ORDER)


def eligible_rows(parsed: DataFrame, table: str) -> DataFrame:
    """All rows that can enter ``table``, in its columns."""
    key, _, values = TABLES[table]
    return parsed.where(eligible_condition(table)).select(*key, *values, *APPLY_ORDER)
