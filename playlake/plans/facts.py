"""Play filters and the fact-table variants.

* first match: one row per distinct play, the lowest matching song id or NULLs (milliseconds kept);
* title and artist: inner join, misses vanish, several matches fan out (whole seconds);
* title only: inner join on the title alone (start time as text);
* three keys: left join on title, artist and whole-second duration, with an md5 play id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.keys import play_id_md5
from playlake.functions.parsing import digits_int
from playlake.functions.timeparts import epoch_seconds_text, start_text, ts_second, ts_timestamp
from playlake.operators import dedup, filters, joins, merge
from playlake.operators.facts import to_fact
from playlake.plans import sql_parts as q
from playlake.sources import tables

SONG_COLS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


# ---- catalogue dimensions used by the lookups -------------------------------------------------

def first_songs(records: DataFrame) -> DataFrame:
    """First record per song_id (lowest src_file)."""
    return merge.first_per_key(records, ["song_id"], ["src_file"], ["src_file", *SONG_COLS]).select(*SONG_COLS)


def first_artists(records: DataFrame) -> DataFrame:
    """First record per artist_id (lowest src_file), its NULL coordinates and '' location kept."""
    return merge.first_per_key(records, ["artist_id"], ["src_file"], ["src_file", *ARTIST_COLS]).select(*ARTIST_COLS)


# ---- filters ------------------------------------------------------------------------------------

def song_plays_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity events that are song plays, every column unchanged, repeats kept."""
    return filters.song_plays(tables.play_log(spark, tables_dir))


SONG_PLAYS_FILTER_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"


def plays_with_song_and_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that name both a song and an artist, as the fact joins require."""
    return filters.plays_with_song_and_artist(tables.play_log(spark, tables_dir))


PLAYS_WITH_SONG_AND_ARTIST_SQL = (
    "SELECT * FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL"
)


def plays_dedup_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays per file (every column, src_file included, NULL equal to NULL) with their copies."""
    return dedup.with_copies(filters.song_plays(tables.play_log(spark, tables_dir)))


PLAYS_DEDUP_PER_FILE_SQL = "SELECT *, count(*) AS copies FROM play_log WHERE page = 'NextSong' GROUP BY ALL"


# ---- lookups and facts --------------------------------------------------------------------------

def song_lookup_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue song matching each distinct reported (title, artist, length) exactly."""
    records = tables.song_records(spark, tables_dir)
    lookup = joins.catalogue_lookup(first_songs(records), first_artists(records))
    triples = filters.song_plays(tables.play_log(spark, tables_dir)).select("song", "artist", "length").distinct()
    cond = [
        triples["song"] == lookup["title"],
        triples["artist"] == lookup["artist_name"],
        triples["length"] == lookup["duration"],
    ]
    return triples.join(lookup, on=cond, how="inner").select("song", "artist", "length", "song_id", "artist_id")


SONG_LOOKUP_MATCHES_SQL = f"""WITH {q.FIRST_SONGS},
{q.FIRST_ARTISTS},
triples AS (SELECT DISTINCT song, artist, length FROM play_log WHERE page = 'NextSong')
SELECT t.song, t.artist, t.length, s.song_id, s.artist_id
FROM triples t JOIN first_songs s ON s.title = t.song AND s.duration = t.length
JOIN first_artists a ON a.artist_id = s.artist_id AND a.artist_name = t.artist"""


def first_match_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per distinct play (whole-row copies in one file count once)."""
    records = tables.song_records(spark, tables_dir)
    lookup = joins.catalogue_lookup(first_songs(records), first_artists(records))
    plays = dedup.distinct_rows(filters.song_plays(tables.play_log(spark, tables_dir)))
    return to_fact(joins.join_first_match(plays, lookup), ts_timestamp("ts"))


def songplays_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match fact: song and artist ids of the lowest exact catalogue match, else NULLs."""
    return first_match_fact(spark, tables_dir)


SONGPLAYS_FIRST_MATCH_SQL = f"""WITH {q.FIRST_MATCH_FACT}
SELECT * FROM fact"""


def songplays_title_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every catalogue record with the same title and artist name (fan-out)."""
    plays = filters.plays_with_song_and_artist(tables.play_log(spark, tables_dir))
    return to_fact(joins.join_title_artist(plays, tables.song_records(spark, tables_dir)), ts_second("ts"))


SONGPLAYS_TITLE_ARTIST_SQL = f"""SELECT {q.TS_SECOND} AS start_time, {q.USER_ID} AS user_id, p.level, s.song_id,
       s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
WHERE p.page = 'NextSong'"""


def songplays_title_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined on title alone; start time as ``yyyy-MM-dd HH:mm:ss`` text."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    # A play may match very many records, so its values are worked out before the join.
    shaped = plays.select("song", start_text("ts").alias("start_time"), digits_int("userId").alias("user_id"), "level",
                          F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    return joins.join_title_only(shaped, tables.song_records(spark, tables_dir)).select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")


SONGPLAYS_TITLE_ONLY_SQL = f"""SELECT strftime({q.TS_MS}, '%Y-%m-%d %H:%M:%S') AS start_time, {q.USER_ID} AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_records s ON s.title = p.song
WHERE p.page = 'NextSong'"""


def three_key_fact(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Left three-key join with an md5 play id; not unique by design (fan-out, same-second plays)."""
    joined = joins.join_three_key_whole_seconds(plays, records)
    start = ts_second("ts")
    return joined.select(
        play_id_md5(F.col("sessionId"), start).alias("playid"),
        start.alias("start_time"),
        digits_int("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )


def songplays_left_three_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play, left-joined on title, artist and whole-second duration, with an md5 play id."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    return three_key_fact(plays, tables.song_records(spark, tables_dir))


THREE_KEY_FACT = f"""three_key AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({q.TS_SECOND}, '%Y-%m-%d %H:%M:%S')) AS playid,
           {q.TS_SECOND} AS start_time, {q.USER_ID} AS user_id, p.level, s.song_id, s.artist_id,
           p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM (SELECT * FROM play_log WHERE page = 'NextSong') p
    LEFT JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
         AND trunc(s.duration) = trunc(p.length))"""

SONGPLAYS_LEFT_THREE_KEY_SQL = f"""WITH {THREE_KEY_FACT}
SELECT * FROM three_key"""


def play_time_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play's epoch-ms time as a timestamp, a whole-second timestamp, epoch seconds text and text."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir))
    return plays.select(
        "ts",
        ts_timestamp("ts").alias("start_time"),
        ts_second("ts").alias("start_second"),
        epoch_seconds_text("ts").alias("epoch_seconds"),
        start_text("ts").alias("start_text"),
    )


PLAY_TIME_FORMS_SQL = f"""SELECT ts, {q.TS_MS} AS start_time, {q.TS_SECOND} AS start_second,
       CAST((ts - ts % 1000) // 1000 AS VARCHAR) AS epoch_seconds,
       strftime({q.TS_MS}, '%Y-%m-%d %H:%M:%S') AS start_text
FROM play_log WHERE page = 'NextSong'"""


def play_id_md5_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays sharing each md5 play id (session id + whole-second start): the id is not a unique key."""
    plays = filters.song_plays(tables.play_log(spark, tables_dir)).where(F.col("sessionId").isNotNull())
    start = ts_second("ts")
    keyed = plays.select(
        play_id_md5(F.col("sessionId"), start).alias("playid"),
        F.col("sessionId").alias("session_id"),
        start.alias("start_second"),
    )
    return keyed.groupBy("playid", "session_id", "start_second").agg(F.count(F.lit(1)).alias("plays"))


PLAY_ID_MD5_SQL = f"""SELECT md5(CAST(sessionId AS VARCHAR) || strftime({q.TS_SECOND}, '%Y-%m-%d %H:%M:%S')) AS playid,
       sessionId AS session_id, {q.TS_SECOND} AS start_second, count(*) AS plays
FROM play_log WHERE page = 'NextSong' AND sessionId IS NOT NULL
GROUP BY ALL"""


def songplays_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` first-match fact rows by start_time, session_id, song_id (NULL last), ranked."""
    fact = first_match_fact(spark, tables_dir)
    order = [F.col("start_time").asc(), F.col("session_id").asc(), F.col("song_id").asc_nulls_last()]
    # A top-k: each task keeps only its n best rows before the final merge.
    top = fact.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *fact.columns)


SONGPLAYS_PREVIEW_SQL = f"""WITH {q.FIRST_MATCH_FACT}
SELECT CAST(row_number() OVER (ORDER BY start_time, session_id, song_id NULLS LAST) AS INTEGER) AS rank, *
FROM fact ORDER BY start_time, session_id, song_id NULLS LAST LIMIT 5"""


def top_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played catalogue songs of the first-match fact, with distinct listeners."""
    fact = first_match_fact(spark, tables_dir).where(F.col("song_id").isNotNull())
    counts = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    records = tables.song_records(spark, tables_dir)
    songs = first_songs(records).select("song_id", "title", "artist_id")
    artists = first_artists(records).select("artist_id", "artist_name")
    named = top.join(songs, "song_id", "left").join(artists, "artist_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())).alias("rank"),
        "song_id", "title", "artist_name", "plays", "listeners",
    )


TOP_SONGS_SQL = f"""WITH {q.FIRST_MATCH_FACT},
counts AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM fact WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.song_id) AS INTEGER) AS rank, c.song_id, s.title,
       a.artist_name, c.plays, c.listeners
FROM counts c LEFT JOIN first_songs s ON s.song_id = c.song_id
LEFT JOIN first_artists a ON a.artist_id = s.artist_id
ORDER BY c.plays DESC, c.song_id LIMIT 10"""
