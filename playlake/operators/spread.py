"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = 32
RUN_ROWS = 1024


def copy_number(copies: int) -> Column:
    """Which copy a row meets; the same for ``RUN_ROWS`` neighbouring rows."""
    run = F.floor(F.monotonically_increasing_id() / RUN_ROWS) + F.spark_partition_id()
    return F.pmod(run, F.lit(copies)).cast("int")


def is_broadcast(stored: DataFrame) -> bool:
    """Whether Spark joins by sending all of this table, read from files, to each executor, as its size is within the session's limit."""
    limit = stored.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def spread_join(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner", copies: int = COPIES) -> DataFrame:
    """Equi-join in which ``small`` has at most one row a key, while ``large`` may have most of its rows in one.

    Every row of ``small`` is copied ``copies`` times and every row of ``large`` meets one of the copies, so the rows
    of a key are dealt over as many tasks. Runs of neighbouring rows meet the same copy: they are often alike and pack
    better together. ``how`` is any join that keeps or drops rows of ``large``.
    """
    dealt = large.withColumn("_copy", copy_number(copies))
    copied = small.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return dealt.join(copied, [*on, "_copy"], how).drop("_copy")
