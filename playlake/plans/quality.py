"""Quality jobs: NULL gates, key violations, rule validation with quarantine, catalogue and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake import specs
from playlake.functions.parsing import DIGITS, is_play
from playlake.functions.timeparts import event_date
from playlake.operators import dedup, quality
from playlake.plans import dimensions, facts
from playlake.plans import sql_parts as q
from playlake.session import checkpointed, scratch_dir
from playlake.sources import tables

FACT_REQUIRED = ["ts", "userId", "level", "sessionId"]


def not_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.play_log(spark, tables_dir)
    return quality.null_counts(log, is_play("page"), FACT_REQUIRED)


def not_null_violations(spark: SparkSession, tables_dir: str, fact_dir: str | None = None) -> DataFrame:
    """NULLs per activity-log column over all events and over plays, gating the fact write.

    When every required column passes, the first-match fact is written to ``fact_dir`` (a fresh
    folder under the shared root by default); otherwise nothing is written and the target stays as
    it was. The report is returned either way (materialised once, so the gate and the caller see
    the same figures).
    """
    report = checkpointed(not_null_report(spark, tables_dir))
    failed = report.where(~F.col("passed")).limit(1).count() > 0
    if not failed:
        target = fact_dir or scratch_dir(spark, "songplays")
        facts.first_match_fact(spark, tables_dir).write.mode("overwrite").parquet(target)
    return report


def _duck_null_rows() -> str:
    parts = []
    for c in specs.PLAY_LOG_COLUMNS:
        req = "true" if c in FACT_REQUIRED else "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE \"{c}\" IS NULL AND page = 'NextSong') AS null_plays, {req} AS required "
            f"FROM play_log")
    return "\nUNION ALL ".join(parts)


NOT_NULL_VIOLATIONS_SQL = f"""SELECT column_name, null_rows, null_plays, required,
       NOT required OR null_plays = 0 AS passed
FROM ({_duck_null_rows()})"""


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that are NULL or repeated in the distinct-row users, songs and artists dimensions."""
    users = dimensions.users_distinct(spark, tables_dir)
    songs = dimensions.songs_distinct(spark, tables_dir)
    artists = dimensions.artists_distinct(spark, tables_dir)

    def shaped(df: DataFrame, table: str, key: str) -> DataFrame:
        v = quality.key_violations(df, key)
        return v.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows")

    return shaped(users, "users", "user_id").unionByName(shaped(songs, "songs", "song_id")).unionByName(
        shaped(artists, "artists", "artist_id"))


PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH
users AS (SELECT DISTINCT {q.USER_ID} AS user_id, firstName, lastName, gender, level
          FROM play_log WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
            FROM song_records)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows FROM users
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM songs GROUP BY song_id HAVING song_id IS NULL OR count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY artist_id
HAVING artist_id IS NULL OR count(*) > 1"""


# ---- rule validation -----------------------------------------------------------------------------

RULES = ["user_id_unparsable", "play_missing_song", "page_near_play", "repeat_in_file"]


def _row_rules() -> list:
    user_bad = (F.col("auth") == F.lit("Logged In")) & ~F.coalesce(F.col("userId").rlike(DIGITS), F.lit(False))
    missing = is_play("page") & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull())
    near = ~is_play("page") & (F.lower(F.trim(F.col("page"))) == F.lit("nextsong"))
    return [(RULES[0], user_bad), (RULES[1], missing), (RULES[2], near)]


def play_log_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rule failures over the activity log, quarantine failing rows, pass the rest on unchanged.

    Whole-row repeats within a file are found by grouping on every column, so a row repeated very many
    times is counted, not gathered. Each group's first copy is judged by
    the row rules; its further copies also fail ``repeat_in_file``. The quarantine table holds one
    line per distinct failing row and rule with a ``copies`` count.
    """
    out = out_dir or scratch_dir(spark, "validation")
    log = tables.play_log(spark, tables_dir)
    groups = dedup.with_copies(log, name="_n")
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in _row_rules()]), lambda x: x.isNotNull())
    # Grouped once and kept for the three outputs below.
    flagged = groups.withColumn("_rules", rules).persist()

    # Quarantine: one line per distinct failing row and rule, with the number of input rows it
    # stands for (all copies for a row rule, the copies after the first for repeat_in_file), so a
    # row repeated very many times is stored once rather than expanded.
    row_failures = flagged.select(*log.columns, F.explode("_rules").alias("rule"), F.col("_n").alias("copies"))
    repeats = flagged.where(F.col("_n") > 1).select(
        *log.columns, F.lit("repeat_in_file").alias("rule"), (F.col("_n") - 1).alias("copies"))
    row_failures.unionByName(repeats).write.mode("overwrite").parquet(f"{out}/quarantine")
    # Passed on: one copy of each row that fails no row rule.
    flagged.where(F.size("_rules") == 0).select(*log.columns).write.mode("overwrite").parquet(f"{out}/clean")

    counts = flagged.agg(
        *[F.sum(F.when(F.array_contains("_rules", name), F.col("_n")).otherwise(0)).alias(name)
          for name, _ in _row_rules()],
        F.sum(F.col("_n") - 1).alias("repeat_in_file"),
    )
    stacked = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in RULES)
    counts.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, failing_rows)").write.mode("overwrite").parquet(
        f"{out}/report")
    flagged.unpersist()
    return spark.read.parquet(f"{out}/report")


PLAY_LOG_VALIDATION_SQL = """WITH g AS (SELECT *, count(*) AS n FROM play_log GROUP BY ALL)
SELECT 'user_id_unparsable' AS rule, coalesce(sum(n) FILTER (WHERE auth = 'Logged In'
       AND NOT coalesce(regexp_full_match(userId, '[0-9]+'), false)), 0) AS failing_rows FROM g
UNION ALL SELECT 'play_missing_song', coalesce(sum(n) FILTER (WHERE page = 'NextSong'
       AND (song IS NULL OR artist IS NULL OR length IS NULL)), 0) FROM g
UNION ALL SELECT 'page_near_play', coalesce(sum(n) FILTER (WHERE page <> 'NextSong'
       AND lower(trim(page)) = 'nextsong'), 0) FROM g
UNION ALL SELECT 'repeat_in_file', coalesce(sum(n - 1), 0) FROM g"""


# ---- catalogue and delivery audits ------------------------------------------------------------------


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song and artist ids whose catalogue records disagree, with versions and records."""
    records = tables.song_records(spark, tables_dir)

    def conflicts(entity: str, key: str, version_cols: list[str]) -> DataFrame:
        per_version = records.groupBy(key, *version_cols).agg(F.count(F.lit(1)).alias("_n"))
        per_id = per_version.groupBy(key).agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("records"))
        return per_id.where(F.col("versions") > 1).select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "versions", F.col("records").cast("long"))

    return conflicts("song", "song_id", ["title", "artist_id", "year", "duration"]).unionByName(
        conflicts("artist", "artist_id", ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]))


CATALOGUE_CONFLICTS_SQL = """WITH sv AS (SELECT song_id, title, artist_id, year, duration, count(*) AS n
                                   FROM song_records GROUP BY ALL),
av AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
       FROM song_records GROUP BY ALL)
SELECT 'song' AS entity, song_id AS id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM sv GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'artist', artist_id, count(*), CAST(sum(n) AS BIGINT) FROM av GROUP BY artist_id HAVING count(*) > 1"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: rows, whole-row repeats inside it, distinct events, and events also in another file.

    Rows are dealt by session once; copies, events and the files of an event are then counted where they lie.
    """
    log = tables.play_log(spark, tables_dir)
    whole = dedup.by_session(log).groupBy(*log.columns, dedup.BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    event = [*dedup.EVENT_KEY, dedup.BLOCK]
    pairs = whole.groupBy("src_file", *event).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    pairs = pairs.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy(*event)))
    known = F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    per_file = pairs.where(F.col("src_file").isNotNull()).groupBy("src_file").agg(
        F.sum("_rows").alias("rows"), (F.sum("_rows") - F.sum("_distinct")).alias("repeats"),
        F.count_if(known).alias("events"), F.count_if(known & (F.col("_files") > 1)).alias("seen_elsewhere"))
    return per_file.where(F.col("events") > 0)


REDELIVERY_REPORT_SQL = """WITH pairs AS (SELECT DISTINCT src_file, sessionId, itemInSession FROM play_log),
fe AS (SELECT sessionId, itemInSession, count(*) AS files FROM pairs GROUP BY ALL),
ev AS (SELECT p.src_file, count(*) AS events, count(*) FILTER (WHERE fe.files > 1) AS seen_elsewhere
       FROM pairs p JOIN fe USING (sessionId, itemInSession) GROUP BY p.src_file),
rw AS (SELECT src_file, count(*) AS rows FROM play_log GROUP BY src_file),
dr AS (SELECT src_file, count(*) AS d FROM (SELECT DISTINCT * FROM play_log) GROUP BY src_file)
SELECT rw.src_file, rw.rows, rw.rows - dr.d AS repeats, ev.events, ev.seen_elsewhere
FROM rw JOIN dr USING (src_file) JOIN ev USING (src_file)"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file date: rows, rows whose event day is earlier than the file's, and the largest lag in days."""
    log = tables.play_log(spark, tables_dir)
    fdate = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    lag = F.datediff(F.col("file_date"), F.col("event_date"))
    dated = log.select(fdate.alias("file_date"), event_date("ts").alias("event_date"))
    return dated.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_date") < F.col("file_date")).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("event_date") < F.col("file_date"), lag)), F.lit(0)).alias("max_days_late"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(coalesce(max(file_date - event_date) FILTER (WHERE event_date < file_date), 0) AS INTEGER)
         AS max_days_late
FROM (SELECT {q.FILE_DATE} AS file_date, CAST({q.TS_MS} AS DATE) AS event_date FROM play_log)
GROUP BY file_date"""


# ---- integrity of a loaded fact ------------------------------------------------------------------

FACT_CHECKS = [
    ("user_id_missing", "SELECT count(*) FROM {songplays} WHERE user_id IS NULL", 0),
    ("level_unknown", "SELECT count(*) FROM {songplays} WHERE level IS NULL OR level NOT IN ('free', 'paid')", 0),
]


def load_integrity_checks(spark: SparkSession, tables_dir: str, checks: list[tuple[str, str, int]] | None = None
                          ) -> DataFrame:
    """Fact rows without their user, song or artist, and the caller's own checks against the values they expect.

    A check is a name, a query that gives one whole number, and the number expected. The query names the tables in
    braces: {songplays}, {users}, {songs} and {artists}. Every check is reported, whatever the others gave.
    """
    model = {
        "songplays": checkpointed(facts.songplays_first_match(spark, tables_dir)),
        "users": tables.known_users(spark, tables_dir),
        "songs": dimensions.songs_insert_ignore(spark, tables_dir),
        "artists": dimensions.artists_insert_ignore(spark, tables_dir),
    }
    return quality.integrity_report(model, "songplays", {"user_id": "users", "song_id": "songs", "artist_id": "artists"},
                                    FACT_CHECKS if checks is None else checks)


LOAD_INTEGRITY_CHECKS_SQL = f"""WITH songplays AS ({facts.SONGPLAYS_FIRST_MATCH_SQL}),
c AS (
    SELECT 'orphan_user_id' AS check_name, 'orphan' AS kind,
           count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known_users)) AS observed
    FROM songplays
    UNION ALL SELECT 'orphan_song_id', 'orphan',
           count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM song_records)) FROM songplays
    UNION ALL SELECT 'orphan_artist_id', 'orphan',
           count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM song_records))
    FROM songplays
    UNION ALL SELECT 'user_id_missing', 'caller', count(*) FILTER (WHERE user_id IS NULL) FROM songplays
    UNION ALL SELECT 'level_unknown', 'caller', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid'))
    FROM songplays)
SELECT check_name, kind, CAST(0 AS BIGINT) AS expected, observed, observed = 0 AS passed FROM c"""
