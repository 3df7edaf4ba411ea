"""Query tables keyed for fixed lookups, loaded from raw CSV event rows, and the lookups themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import specs
from playlake.operators import filters, keyed
from playlake.session import checkpointed, scratch_dir
from playlake.sinks.files import write_quoted_csv
from playlake.sinks.keyed import KeyedTable, create_table, open_table
from playlake.sources import tables

DEFAULT_BUCKETS = 16


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.parsed_compact(filters.compact_rows(tables.event_csv_rows(spark, tables_dir)))


def _create(parsed: DataFrame, table: str, path: str, buckets: int) -> KeyedTable:
    return create_table(keyed.keyed_rows(parsed, table), path, keyed.PARTITION_KEYS[table], keyed.TABLES[table][1], keyed.APPLY_ORDER, buckets)


def stored_table(spark: SparkSession, tables_dir: str, table: str, table_dir: str | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """Open the query table stored in ``table_dir``; build it from the raw rows if there is none yet."""
    path = table_dir or scratch_dir(spark, table)
    return open_table(spark, path) or _create(_parsed(spark, tables_dir), table, path, buckets)


def _rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    key, _, values = keyed.TABLES[table]
    return stored_table(spark, tables_dir, table).rows().select(*key, *values)


def plays_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was played at each position of each session; last write wins per (session, item)."""
    return _rows(spark, tables_dir, "plays_by_session")


def plays_by_user_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's session playlist keyed by (user, session), clustered by item; last write wins."""
    return _rows(spark, tables_dir, "plays_by_user_session")


def listeners_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who listened to each title, keyed by (song, user): repeat listens collapse to one row."""
    return _rows(spark, tables_dir, "listeners_by_song")


# DuckDB statements of the three tables.
_SIGNED_TRIM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
PARSED_COMPACT = f"""parsed AS (
    SELECT src_file, row_no, {_SIGNED_TRIM.format(c='sessionId')} AS session_id,
           {_SIGNED_TRIM.format(c='itemInSession')} AS item_in_session,
           {_SIGNED_TRIM.format(c='userId')} AS user_id, artist, song,
           CASE WHEN regexp_full_match(length, {_DEC}) THEN TRY_CAST(length AS DOUBLE) END AS length,
           firstName AS first_name, lastName AS last_name
    FROM event_csv_rows WHERE artist IS NOT NULL AND artist <> '')"""

PLAYS_BY_SESSION_SQL = f"""WITH {PARSED_COMPACT}
SELECT session_id, item_in_session, artist, song, length FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY src_file DESC, row_no DESC) rn
    FROM parsed WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL) WHERE rn = 1"""

PLAYS_BY_USER_SESSION_SQL = f"""WITH {PARSED_COMPACT}
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                                 ORDER BY src_file DESC, row_no DESC) rn
    FROM parsed WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL) WHERE rn = 1"""

LISTENERS_BY_SONG_SQL = f"""WITH {PARSED_COMPACT}
SELECT song, user_id, first_name, last_name FROM (
    SELECT *, row_number() OVER (PARTITION BY song, user_id ORDER BY src_file DESC, row_no DESC) rn
    FROM parsed WHERE song IS NOT NULL AND song <> '' AND user_id IS NOT NULL) WHERE rn = 1"""


def keyed_query_tables_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Compact the CSV rows to quoted CSV and load the three keyed query tables; report row counts.

    Rows left out of each table for unparsable keys are counted in ``left_out`` beside the tables.
    """
    out = out_dir or scratch_dir(spark, "query_tables")
    compact = filters.compact_rows(tables.event_csv_rows(spark, tables_dir))
    write_quoted_csv(compact.select("src_file", "row_no", *specs.COMPACT_FIELDS), f"{out}/compact_events")
    parsed = keyed.parsed_compact(compact)
    parsed.agg(*[keyed.left_out_count(parsed, t) for t in keyed.TABLES]).write.mode("overwrite").parquet(
        f"{out}/left_out")
    counts = [compact.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("compact_events").alias("table_name"), "row_count")]
    for t in keyed.TABLES:
        stored = _create(parsed, t, f"{out}/{t}", buckets)
        counts.append(stored.rows().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


KEYED_QUERY_TABLES_LOAD_SQL = f"""WITH {PARSED_COMPACT}
SELECT 'compact_events' AS table_name, count(*) AS row_count FROM parsed
UNION ALL SELECT 'plays_by_session', count(*) FROM (SELECT DISTINCT session_id, item_in_session FROM parsed
    WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL)
UNION ALL SELECT 'plays_by_user_session', count(*) FROM (SELECT DISTINCT user_id, session_id, item_in_session
    FROM parsed WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL)
UNION ALL SELECT 'listeners_by_song', count(*) FROM (SELECT DISTINCT song, user_id FROM parsed
    WHERE song IS NOT NULL AND song <> '' AND user_id IS NOT NULL)"""


def keyed_table_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the session table by hashed session id, sorted by item, and report each bucket directory."""
    return stored_table(spark, tables_dir, "plays_by_session", out_dir, buckets).report()


def merge_event_rows(rows: DataFrame, root: str) -> DataFrame:
    """Merge newly arrived raw event rows into the three query tables stored under ``root``, and report the change.

    Rows count as in the first load: compact rows only, the last in file and row order winning over stored and new ones.
    """
    spark = rows.sparkSession
    parsed = checkpointed(keyed.parsed_compact(filters.compact_rows(rows)))
    out = []
    for name in keyed.TABLES:
        table = open_table(spark, f"{root}/{name}")
        if table is None:
            raise FileNotFoundError(f"no query table at {root}/{name}")
        before = table.rows().count()
        inserted, replaced = table.merge(keyed.eligible_rows(parsed, name))
        out.append((name, before, inserted, replaced, table.rows().count()))
    return spark.createDataFrame(out, "table_name string, rows_before long, inserted long, replaced long, rows_after long")


# ---- lookups -----------------------------------------------------------------------------------


def session_item_lookup(spark: SparkSession, tables_dir: str, session_id: int | None = None,
                        item_in_session: int | None = None, table_dir: str | None = None) -> DataFrame:
    """Artist, song and length at one position of one session, read from the session table stored in ``table_dir``.

    By default the key is that of the first compact row (in file and row order) whose key parses.
    """
    if session_id is None or item_in_session is None:
        parsed = _parsed(spark, tables_dir).where(keyed.eligible_condition("plays_by_session"))
        first = parsed.agg(F.min(F.struct(*keyed.APPLY_ORDER, "session_id", "item_in_session")).alias("f")).first()
        if first is None or first["f"] is None:
            session_id, item_in_session = -1, -1
        else:
            session_id, item_in_session = first["f"]["session_id"], first["f"]["item_in_session"]
    table = stored_table(spark, tables_dir, "plays_by_session", table_dir)
    return table.lookup(session_id=session_id, item_in_session=item_in_session).select(
        "session_id", "item_in_session", "artist", "song", "length")


SESSION_ITEM_LOOKUP_SQL = f"""WITH {PARSED_COMPACT},
first_key AS (SELECT session_id, item_in_session FROM parsed
              WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL ORDER BY src_file, row_no LIMIT 1),
t AS ({PLAYS_BY_SESSION_SQL.replace(f"WITH {PARSED_COMPACT}", "")})
SELECT t.* FROM t JOIN first_key USING (session_id, item_in_session)"""


def user_session_playlist(spark: SparkSession, tables_dir: str, user_id: int = 42, session_id: int | None = None,
                          table_dir: str | None = None) -> DataFrame:
    """The songs one user heard in one session, from the table stored in ``table_dir``, with artist and name; order by item_in_session to show.

    By default the session is the user's lowest session id in the table.
    """
    table = stored_table(spark, tables_dir, "plays_by_user_session", table_dir)
    if session_id is None:
        # The user's rows live in many buckets (the partition key includes the session), so this
        # default is found with one aggregate over the table.
        row = table.rows().where(F.col("user_id") == F.lit(user_id)).agg(
            F.min("session_id").alias("s")).first()
        session_id = row["s"] if row is not None and row["s"] is not None else -1
    rows = table.lookup(user_id=user_id, session_id=session_id)
    return rows.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


USER_SESSION_PLAYLIST_SQL = f"""WITH t AS ({PLAYS_BY_USER_SESSION_SQL}),
s AS (SELECT min(session_id) AS session_id FROM t WHERE user_id = 42)
SELECT item_in_session, artist, song, first_name, last_name FROM t JOIN s USING (session_id)
WHERE user_id = 42 ORDER BY item_in_session"""


def song_listeners(spark: SparkSession, tables_dir: str, song: str | None = None,
                   table_dir: str | None = None) -> DataFrame:
    """Every listener of one title, read from the song table stored in ``table_dir``.

    By default the title with the most listeners, ties broken by the lowest text.
    """
    table = stored_table(spark, tables_dir, "listeners_by_song", table_dir)
    if song is None:
        counts = table.rows().groupBy("song").agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.col("n").desc(), F.col("song").asc()).limit(1).first()
        song = top["song"] if top is not None else ""
    rows = table.lookup(song=song)
    return rows.select("user_id", "first_name", "last_name").orderBy("user_id")


SONG_LISTENERS_SQL = f"""WITH t AS ({LISTENERS_BY_SONG_SQL}),
top AS (SELECT song FROM t GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM t JOIN top USING (song) ORDER BY user_id"""
