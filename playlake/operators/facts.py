"""Shaping joined plays into fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int


def fact_columns(joined: DataFrame, start_time: Column) -> list[Column]:
    return [
        start_time.alias("start_time"),
        digits_int("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def to_fact(joined: DataFrame, start_time: Column) -> DataFrame:
    return joined.select(*fact_columns(joined, start_time))
