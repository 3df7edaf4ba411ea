"""Plays to catalogue joins: the four fact variants differ only in keys, join type and reduction.

No side is forced into a broadcast: the catalogue grows with the data, so the planner decides
from its size (``autoBroadcastJoinThreshold``) and adaptive execution re-plans at run time, also
splitting skewed partitions of heavily played titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.parsing import truncate_toward_zero


def catalogue_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artist rows: ``title, artist_name, duration, song_id, artist_id``."""
    return songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "artist_name"), on="artist_id", how="inner"
    ).select("title", "artist_name", "duration", "song_id", "artist_id")


def first_match_lookup(lookup: DataFrame) -> DataFrame:
    """One row per ``(title, artist_name, duration)``: the match with the lowest song_id."""
    return lookup.groupBy("title", "artist_name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_m")
    ).select("title", "artist_name", "duration", F.col("_m.song_id").alias("song_id"),
             F.col("_m.artist_id").alias("artist_id"))


def join_first_match(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of plays to a reduced lookup on title, artist and exact duration (at most one hit)."""
    reduced = first_match_lookup(lookup)
    cond = [
        plays["song"] == reduced["title"],
        plays["artist"] == reduced["artist_name"],
        plays["length"] == reduced["duration"],
    ]
    return plays.join(reduced, on=cond, how="left").drop("title", "artist_name", "duration")


def join_title_artist(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title and artist name: misses vanish, several matches fan out."""
    s = songs.select("title", "artist_name", "song_id", "artist_id")
    cond = [plays["song"] == s["title"], plays["artist"] == s["artist_name"]]
    return plays.join(s, on=cond, how="inner").drop("title", "artist_name")


def join_title_only(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title alone, so other artists' songs of that title match too."""
    s = songs.select("title", "song_id", "artist_id")
    return plays.join(s, on=plays["song"] == s["title"], how="inner").drop("title")


def _match_key(title: str, artist: str, seconds: Column) -> Column:
    """A 128-bit digest of title, artist and whole seconds, NULL if one of them is. The lengths keep the parts apart."""
    return F.unhex(F.md5(F.concat(F.length(title), F.lit(","), F.length(artist), F.lit(","), seconds, F.lit(","), title, artist)))


def join_three_key_whole_seconds(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join on title, artist name and duration truncated toward zero; misses keep NULL ids.

    Both sides are joined by a digest of the three, so that their texts need not be sent along.
    """
    s = songs.select(_match_key("title", "artist_name", truncate_toward_zero("duration", "long")).alias("_match"), "song_id", "artist_id")
    p = plays.withColumn("_match", _match_key("song", "artist", truncate_toward_zero("length", "long")))
    return p.join(s, "_match", "left").drop("_match")
