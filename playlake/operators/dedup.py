"""Duplicate handling: whole-row copies, event identity and re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.sequence import position_block

EVENT_KEY = ["sessionId", "itemInSession"]
BLOCK = "_event_block"


def by_session(events: DataFrame) -> DataFrame:
    """Events dealt by session, long ones in blocks of positions, with the block in column ``BLOCK``.

    All copies of an event meet in one task, so grouping by columns that hold ``EVENT_KEY`` and ``BLOCK`` moves no row
    again. The rows of a session are much alike: together they pack better than rows dealt by all their columns.
    """
    return events.withColumn(BLOCK, position_block()).repartition("sessionId", BLOCK)


def distinct_rows(events: DataFrame) -> DataFrame:
    """Each distinct event row once (NULL equal to NULL)."""
    return by_session(events).distinct().drop(BLOCK)


def with_copies(df: DataFrame, columns: list[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of times it occurs.

    Whole events are dealt by session first, see :func:`by_session`; no task then holds the distinct rows of all it has
    read. Other rows are counted before the shuffle and again after it.
    """
    cols = columns or df.columns
    count = F.count(F.lit(1)).alias(name)
    if set(EVENT_KEY) <= set(cols):
        return by_session(df).groupBy(*cols, BLOCK).agg(count).drop(BLOCK)
    return df.groupBy(*cols).agg(count)


def distinct_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event ``(sessionId, itemInSession)`` with its key and the given columns.

    Copies of one event normally agree outside ``src_file``; should they not, the copy from the
    lowest file wins, then the lowest by the given columns (NULL first), so the result is deterministic.
    The pick is a grouped minimum, combined map-side before the shuffle; only these columns are read.
    """
    packed = F.min(F.struct("src_file", *columns)).alias("_first")
    return events.groupBy(*EVENT_KEY).agg(packed).select(*EVENT_KEY, *[f"_first.{c}" for c in columns])
