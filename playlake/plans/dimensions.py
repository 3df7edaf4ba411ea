"""Dimension tables: distinct tuples, first-wins inserts, level upserts and time tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int
from playlake.functions.timeparts import (
    WEEKDAY_MONDAY_0,
    WEEKDAY_MONDAY_1,
    WEEKDAY_SUNDAY_0,
    calendar_parts,
    month_text_and_weekday_sunday0_text,
    ts_second,
    ts_timestamp,
)
from playlake.operators import filters, joins, merge
from playlake.plans import facts
from playlake.plans import sql_parts as q
from playlake.sources import tables

PLAY_ORDER = ["ts", "sessionId", "itemInSession"]


def user_rows(plays: DataFrame) -> DataFrame:
    return plays.select(
        digits_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    )


def users_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user tuples over plays; two levels or two surnames give two rows."""
    return user_rows(filters.song_plays(tables.play_log(spark, tables_dir))).distinct()


USERS_DISTINCT_SQL = f"""SELECT DISTINCT {q.USER_ID} AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level FROM play_log WHERE page = 'NextSong'"""


def songs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct song tuples of the catalogue, each value in the column of its own name."""
    return tables.song_records(spark, tables_dir).select(*facts.SONG_COLS).distinct()


SONGS_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"


def artists_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artist tuples; an artist whose records disagree appears once per version."""
    return tables.song_records(spark, tables_dir).select(*facts.ARTIST_COLS).distinct()


ARTISTS_DISTINCT_SQL = """SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_records"""


def songs_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs dimension: the first record per song_id wins, later corrections are ignored."""
    return facts.first_songs(tables.song_records(spark, tables_dir))


SONGS_INSERT_IGNORE_SQL = f"WITH {q.FIRST_SONGS} SELECT * FROM first_songs"


def artists_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists dimension: the first record per artist_id wins, NULL coordinates included."""
    return facts.first_artists(tables.song_records(spark, tables_dir))


ARTISTS_INSERT_IGNORE_SQL = f"WITH {q.FIRST_ARTISTS} SELECT * FROM first_artists"


def identified_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with an integer user_id and the columns the user merges need."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    return plays.select(
        digits_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", *PLAY_ORDER,
    ).where(F.col("user_id").isNotNull())


def users_upsert_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing users merged with plays: names kept from the earliest source, level from the latest play."""
    existing = tables.known_users(spark, tables_dir)
    return merge.users_level_merge(existing, identified_plays(spark, tables_dir), PLAY_ORDER)


USERS_UPSERT_LEVEL_SQL = f"""WITH plays AS (
    SELECT CAST({q.USER_ID} AS BIGINT) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
    FROM play_log WHERE page = 'NextSong' AND {q.USER_ID} IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession,
                  firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS first_rn,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                  level DESC NULLS LAST) AS last_rn FROM plays),
firsts AS (SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
           FROM ranked f JOIN ranked l ON f.user_id = l.user_id AND l.last_rn = 1 WHERE f.first_rn = 1)
SELECT coalesce(k.user_id, f.user_id) AS user_id,
       CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE f.first_name END AS first_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE f.last_name END AS last_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE f.gender END AS gender,
       CASE WHEN f.user_id IS NOT NULL THEN f.level ELSE k.level END AS level
FROM known_users k FULL OUTER JOIN firsts f ON k.user_id = f.user_id"""


def users_prefer_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: the latest paid play if there is one, else the latest play."""
    plays = identified_plays(spark, tables_dir).withColumn("_paid", F.col("level") == F.lit("paid"))
    return merge.last_per_key(
        plays, ["user_id"], ["_paid", *PLAY_ORDER], ["user_id", "_paid", *PLAY_ORDER, "first_name", "last_name",
                                                     "gender", "level"]
    ).select("user_id", "first_name", "last_name", "gender", "level")


USERS_PREFER_PAID_SQL = f"""SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY level = 'paid' DESC, ts DESC, sessionId DESC,
        itemInSession DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
        level DESC NULLS LAST) AS rn
    FROM (SELECT {q.USER_ID} AS user_id, * FROM play_log WHERE page = 'NextSong') WHERE user_id IS NOT NULL)
WHERE rn = 1"""


def time_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every play's start time (milliseconds kept), weekday Monday = 0."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    t = ts_timestamp("ts")
    return plays.select(t.alias("start_time")).select("start_time", *calendar_parts("start_time", WEEKDAY_MONDAY_0))


def _duck_parts(t: str, weekday: str) -> str:
    return (f"CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
            f"CAST(week({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
            f"CAST(year({t}) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday")


TIME_PER_PLAY_SQL = f"""SELECT start_time, {_duck_parts('start_time', 'isodow(start_time) - 1')}
FROM (SELECT {q.TS_MS} AS start_time FROM play_log WHERE page = 'NextSong')"""


def time_enriched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with its event columns plus calendar parts, weekday Monday = 1 to Sunday = 7."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    with_t = plays.withColumn("start_time", ts_timestamp("ts"))
    return with_t.select(*with_t.columns, *calendar_parts("start_time", WEEKDAY_MONDAY_1))


TIME_ENRICHED_PLAYS_SQL = f"""SELECT *, {_duck_parts('start_time', 'isodow(start_time)')}
FROM (SELECT *, {q.TS_MS} AS start_time FROM play_log WHERE page = 'NextSong')"""


def time_per_fact_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts per three-key fact row (fan-out and repeats kept); month and weekday as text."""
    fact = facts.songplays_left_three_key(spark, tables_dir)
    return fact.select("start_time", *month_text_and_weekday_sunday0_text("start_time"))


TIME_PER_FACT_ROW_SQL = f"""WITH {facts.THREE_KEY_FACT}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM three_key"""


def time_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each distinct whole-second start time of the title-and-artist fact, Sunday = 0.

    Start times are made distinct before the parts are derived, so the parts are computed once
    per second rather than once per fact row.
    """
    plays = filters.plays_with_song_and_artist(tables.play_log(spark, tables_dir))
    fact = joins.join_title_artist(plays, tables.song_records(spark, tables_dir))
    starts = fact.select(ts_second("ts").alias("start_time")).distinct()
    return starts.select("start_time", *calendar_parts("start_time", WEEKDAY_SUNDAY_0))


TIME_DISTINCT_SQL = f"""SELECT start_time, {_duck_parts('start_time', 'dayofweek(start_time)')}
FROM (SELECT DISTINCT {q.TS_SECOND} AS start_time
      FROM play_log p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
      WHERE p.page = 'NextSong')"""
