"""Listening reports over distinct events: sessions, listeners, levels, matches, transitions, top artists.

Events are identified by ``(sessionId, itemInSession)``; repeats and re-sends count once. Per-user
and per-session sequences use the bucketed previous/next operators, so a very active listener or a
very long session is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int, is_play
from playlake.functions.timeparts import event_date, ts_timestamp
from playlake.operators import dedup
from playlake.operators.sequence import hour_bucket, position_block, with_next, with_previous, with_running_max
from playlake.plans import sql_parts as q
from playlake.sources import tables

USER_ORDER = ["ts", "sessionId", "itemInSession"]


def events(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Distinct events of the activity log: their key and the given columns."""
    return dedup.distinct_events(tables.play_log(spark, tables_dir), columns)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: user, start, end, span, events, plays, distinct songs and seconds listened."""
    ev = events(spark, tables_dir, ["artist", "length", "page", "song", "ts", "userId"]).withColumn("_play", is_play("page")).withColumn("_uid", digits_int("userId"))
    pair = F.when(F.col("_play") & F.col("song").isNotNull() & F.col("artist").isNotNull(),
                  F.struct("song", "artist"))
    agg = ev.groupBy("sessionId").agg(
        F.min("_uid").alias("user_id"),
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("_play").alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(F.col("_play"), F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )
    return agg.select(
        F.col("sessionId").alias("session_id"), "user_id",
        ts_timestamp("_lo").alias("started"), ts_timestamp("_hi").alias("ended"),
        F.floor((F.col("_hi") - F.col("_lo")) / 1000).cast("long").alias("span_seconds"),
        "events", "plays", "distinct_songs", "listened_seconds",
    )


SESSION_SUMMARY_SQL = f"""WITH {q.distinct_events('artist', 'length', 'page', 'song', 'ts', 'userId')}
SELECT sessionId AS session_id, min({q.USER_ID}) AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       CAST(floor((max(ts) - min(ts)) / 1000) AS BIGINT) AS span_seconds, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds
FROM events GROUP BY sessionId"""


def listener_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener: sessions, plays, paid plays, active days, first and last play."""
    plays = events(spark, tables_dir, ["level", "page", "ts", "userId"]).where(is_play("page")).withColumn("user_id", digits_int("userId")).where(
        F.col("user_id").isNotNull())
    agg = plays.groupBy("user_id").agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"),
        F.count_distinct(event_date("ts")).alias("active_days"),
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
    )
    return agg.select("user_id", "sessions", "plays", "paid_plays", "active_days",
                      ts_timestamp("_lo").alias("first_play"), ts_timestamp("_hi").alias("last_play"))


LISTENER_ACTIVITY_SUMMARY_SQL = f"""WITH {q.distinct_events('level', 'page', 'ts', 'userId')}
SELECT user_id, count(DISTINCT sessionId) AS sessions, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days,
       epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play
FROM (SELECT *, {q.USER_ID} AS user_id FROM events WHERE page = 'NextSong') WHERE user_id IS NOT NULL
GROUP BY user_id"""


def daily_plays_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per day and level, with a subtotal per day and a grand total (rollup)."""
    plays = events(spark, tables_dir, ["level", "page", "ts", "userId"]).where(is_play("page")).select(
        event_date("ts").alias("day"), "level", digits_int("userId").alias("user_id"))
    rolled = plays.rollup("day", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") != 2).select(
        "day", F.when(F.col("_g") > 0, F.lit("ALL")).otherwise(F.col("level")).alias("level"), "plays", "listeners")


DAILY_PLAYS_BY_LEVEL_SQL = f"""WITH {q.distinct_events('level', 'page', 'ts', 'userId')},
p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, {q.USER_ID} AS user_id FROM events WHERE page = 'NextSong')
SELECT day, level, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM p GROUP BY day, level
UNION ALL SELECT day, 'ALL', count(*), count(DISTINCT user_id) FROM p GROUP BY day
UNION ALL SELECT NULL, 'ALL', count(*), count(DISTINCT user_id) FROM p"""


def _user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir, ["level", "ts", "userId"]).withColumn("user_id", digits_int("userId")).where(
        F.col("user_id").isNotNull()).select("user_id", "level", *USER_ORDER)


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener event with the level of the listener's previous event."""
    return with_previous(_user_events(spark, tables_dir), ["user_id"], USER_ORDER, hour_bucket("ts"), ["level"])


def user_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each listener's level: one row per run of consecutive events at one level."""
    prev = level_changes(spark, tables_dir)
    start_key = F.when(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")),
                       F.struct(*USER_ORDER))
    marked = prev.withColumn("_start", start_key)
    runs_of = with_running_max(marked, ["user_id"], USER_ORDER, hour_bucket("ts"), "_start", "_run")
    runs = runs_of.groupBy("user_id", "_run").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.when(F.col("_start").isNotNull(), F.col("level"))).alias("level"))
    runs = runs.select("user_id", "level", "events", F.col("_run.ts").alias("_from_ts"),
                       F.col("_run.sessionId").alias("_from_s"), F.col("_run.itemInSession").alias("_from_i"))
    nxt = with_next(runs, ["user_id"], ["_from_ts", "_from_s", "_from_i"], hour_bucket("_from_ts"), ["_from_ts"])
    return nxt.select(
        "user_id", "level", ts_timestamp("_from_ts").alias("valid_from"),
        ts_timestamp("next__from_ts").alias("valid_to"), "events",
        F.col("next__from_ts").isNull().alias("is_current"),
    )


USER_LEVEL_HISTORY_SQL = f"""WITH {q.distinct_events('level', 'ts', 'userId')},
u AS (SELECT {q.USER_ID} AS user_id, level, ts, sessionId, itemInSession FROM events),
p AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev
      FROM u WHERE user_id IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS run FROM p),
runs AS (SELECT user_id, run, arg_min(level, (ts, sessionId, itemInSession)) AS level,
                min(ts) AS from_ts, count(*) AS events FROM r GROUP BY user_id, run)
SELECT user_id, level, epoch_ms(from_ts) AS valid_from,
       epoch_ms(lead(from_ts) OVER (PARTITION BY user_id ORDER BY run)) AS valid_to, events,
       lead(from_ts) OVER (PARTITION BY user_id ORDER BY run) IS NULL AS is_current
FROM runs"""


def level_changes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, listeners' level changes: upgrades free to paid, downgrades paid to free, and others."""
    prev = level_changes(spark, tables_dir)
    changes = prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    up = (F.col("prev_level") == F.lit("free")) & (F.col("level") == F.lit("paid"))
    down = (F.col("prev_level") == F.lit("paid")) & (F.col("level") == F.lit("free"))
    return changes.groupBy(event_date("ts").alias("day")).agg(
        F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"),
        F.count_if(~up & ~down).alias("other_changes"))


LEVEL_CHANGES_DAILY_SQL = f"""WITH {q.distinct_events('level', 'ts', 'userId')},
p AS (SELECT ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev
      FROM (SELECT *, {q.USER_ID} AS user_id FROM events) WHERE user_id IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
       count(*) FILTER (WHERE NOT (prev = 'free' AND level = 'paid') AND NOT (prev = 'paid' AND level = 'free'))
         AS other_changes
FROM p WHERE prev IS NOT NULL AND prev <> level GROUP BY 1"""


def catalogue_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: plays, those the catalogue explains by title and artist, and those also by exact length."""
    plays = events(spark, tables_dir, ["artist", "length", "page", "song", "ts"]).where(is_play("page"))
    records = tables.song_records(spark, tables_dir)
    by_name = records.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct().withColumn(
        "_ta", F.lit(True))
    exact = records.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                           F.col("duration").alias("length")).distinct().withColumn("_ex", F.lit(True))
    j = plays.join(by_name, ["song", "artist"], "left").join(exact, ["song", "artist", "length"], "left")
    return j.groupBy(event_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_ta").isNotNull()).alias("title_artist"),
        F.count_if(F.col("_ex").isNotNull()).alias("exact"))


CATALOGUE_MATCH_RATE_SQL = f"""WITH {q.distinct_events('artist', 'length', 'page', 'song', 'ts')},
ta AS (SELECT DISTINCT title, artist_name FROM song_records),
ex AS (SELECT DISTINCT title, artist_name, duration FROM song_records)
SELECT CAST(epoch_ms(p.ts) AS DATE) AS day, count(*) AS plays, count(ta.title) AS title_artist, count(ex.title) AS exact
FROM (SELECT * FROM events WHERE page = 'NextSong') p
LEFT JOIN ta ON ta.title = p.song AND ta.artist_name = p.artist
LEFT JOIN ex ON ex.title = p.song AND ex.artist_name = p.artist AND ex.duration = p.length
GROUP BY 1"""


def song_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of which (song, artist) follows which within sessions, in item order."""
    plays = events(spark, tables_dir, ["artist", "page", "song"]).where(is_play("page") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    plays = plays.select("sessionId", "itemInSession", "song", "artist")
    nxt = with_next(plays, ["sessionId"], ["itemInSession"], position_block("itemInSession"), ["song", "artist"])
    return nxt.where(F.col("next_song").isNotNull()).groupBy(
        F.col("song").alias("from_song"), F.col("artist").alias("from_artist"),
        F.col("next_song").alias("to_song"), F.col("next_artist").alias("to_artist"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


SONG_TRANSITIONS_SQL = f"""WITH {q.distinct_events('artist', 'page', 'song')},
p AS (SELECT song, artist, lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist
      FROM events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
      WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession))
SELECT song AS from_song, artist AS from_artist, to_song, to_artist, count(*) AS transitions
FROM p WHERE to_song IS NOT NULL GROUP BY ALL"""


def daily_top_artists(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most played artists of each day (ties by lower artist text)."""
    plays = events(spark, tables_dir, ["artist", "page", "ts"]).where(is_play("page") & F.col("artist").isNotNull())
    counts = plays.groupBy(event_date("ts").alias("day"), "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(F.col("plays").desc(), F.col("artist").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "artist", "plays")


DAILY_TOP_ARTISTS_SQL = f"""WITH {q.distinct_events('artist', 'page', 'ts')},
c AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, artist, count(*) AS plays FROM events
      WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, artist, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, artist) AS rank FROM c) WHERE rank <= 3"""
