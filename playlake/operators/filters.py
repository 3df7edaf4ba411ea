"""Row filters of the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.parsing import is_play


def song_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly ``NextSong``; every column unchanged, repeats kept."""
    return events.where(is_play("page"))


def plays_with_song_and_artist(events: DataFrame) -> DataFrame:
    """Plays naming both a song and an artist (an empty string counts as present)."""
    return song_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())


def compact_rows(csv_rows: DataFrame) -> DataFrame:
    """CSV event rows that name an artist: neither NULL nor ''. No page test, repeats kept."""
    return csv_rows.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
