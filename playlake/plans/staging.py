"""Staging jobs: typed events from raw JSON lines and CSV text, staged catalogue records, file accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake import specs
from playlake.functions.parsing import digits_int, is_play
from playlake.operators import dedup, filters, merge
from playlake.plans import sql_parts as q
from playlake.session import scratch_dir
from playlake.sinks.files import read_quoted_csv, write_quoted_csv
from playlake.sources import staging, tables

# ---- JSON log lines -----------------------------------------------------------------------------


def stage_events_json_paths(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage raw app log lines into typed event columns; unparsable lines go to a quarantine table.

    Writes ``staging_events`` and ``quarantine`` under ``out_dir`` and returns the staged table as
    read back.
    """
    out = out_dir or scratch_dir(spark, "stage_events")
    staged, rejected, parsed_rows = staging.stage_log_lines_once(tables.log_lines(spark, tables_dir))
    staged.write.mode("overwrite").parquet(f"{out}/staging_events")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    parsed_rows.unpersist()
    return spark.read.parquet(f"{out}/staging_events")


def _duck_text(key: str) -> str:
    return f"CASE WHEN json_type(value, '$.{key}') = 'VARCHAR' THEN value->>'$.{key}' END AS {key}"


def _duck_int(key: str, to: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(value, '$.{key}') AS {to}) END AS {key}")


def _duck_number(key: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST(json_extract(value, '$.{key}') AS DOUBLE) END AS {key}")


def _duck_event_columns() -> str:
    cols = []
    for name, _ in specs.EVENT_FIELDS:
        if name == "userId":
            cols.append("CASE WHEN json_type(value, '$.userId') = 'VARCHAR' THEN value->>'$.userId' "
                        "WHEN json_type(value, '$.userId') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                        "THEN CAST(json_extract(value, '$.userId') AS VARCHAR) END AS userId")
        elif name in staging.TEXT_KEYS:
            cols.append(_duck_text(name))
        elif name in staging.INT_KEYS:
            cols.append(_duck_int(name, "BIGINT" if name == "ts" else "INTEGER"))
        else:
            cols.append(_duck_number(name))
    return ",\n       ".join(cols)


VALID_LINE = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"

OBJECT_LINES = f"""object_lines AS MATERIALIZED (SELECT src_file, line_no, value FROM log_lines WHERE {VALID_LINE})"""

STAGED_LINES = f"""{OBJECT_LINES},
staged_lines AS (
SELECT src_file, line_no,
       {_duck_event_columns()}
FROM object_lines)"""

STAGE_EVENTS_JSON_PATHS_SQL = f"WITH {STAGED_LINES} SELECT * FROM staged_lines"


def log_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-level key of the JSON log lines with its frequency, JSON nulls and inferred type."""
    return staging.infer_key_schema(tables.log_lines(spark, tables_dir))


LOG_SCHEMA_INFERENCE_SQL = f"""WITH {OBJECT_LINES},
pairs AS (
    SELECT k AS key_name, json_type(json_extract(value, '$."' || k || '"')) AS t
    FROM (SELECT value, unnest(json_keys(value)) AS k FROM object_lines)),
agg AS (
    SELECT key_name, count(*) AS lines_with_key, count(*) FILTER (WHERE t = 'NULL') AS null_values,
           count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT')) AS ints,
           count(*) FILTER (WHERE t = 'DOUBLE') AS fracs,
           count(*) FILTER (WHERE t = 'VARCHAR') AS strs,
           count(*) FILTER (WHERE t = 'BOOLEAN') AS bools
    FROM pairs GROUP BY key_name)
SELECT key_name, lines_with_key, null_values,
       CASE WHEN lines_with_key = null_values THEN NULL
            WHEN ints = lines_with_key - null_values THEN 'bigint'
            WHEN ints + fracs = lines_with_key - null_values THEN 'double'
            WHEN bools = lines_with_key - null_values THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM agg"""


# ---- CSV event rows ------------------------------------------------------------------------------


def typed_csv_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV event text cast to typed columns, with a per-row count of values that do not parse."""
    return staging.cast_csv_events(tables.event_csv_rows(spark, tables_dir))


_SIGNED = "'[+-]?[0-9]+'"
_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _duck_csv_value(name: str) -> tuple[str, str | None]:
    if name in specs.CSV_INT_FIELDS or name in specs.CSV_LONG_FIELDS:
        to = "BIGINT" if name in specs.CSV_LONG_FIELDS else "INTEGER"
        expr = f"CASE WHEN regexp_full_match({name}, {_SIGNED}) THEN TRY_CAST({name} AS {to}) END"
    elif name in specs.CSV_DOUBLE_FIELDS:
        expr = f"CASE WHEN regexp_full_match({name}, {_DECIMAL}) THEN TRY_CAST({name} AS DOUBLE) END"
    else:
        return f"nullif({name}, '')", None
    bad = f"CASE WHEN {name} IS NOT NULL AND {name} <> '' AND ({expr}) IS NULL THEN 1 ELSE 0 END"
    return expr, bad


def _duck_typed_csv() -> str:
    cols, bads = [], []
    for name in specs.CSV_EVENT_FIELDS:
        expr, bad = _duck_csv_value(name)
        cols.append(f"{expr} AS {name}")
        if bad:
            bads.append(bad)
    return ",\n       ".join(cols) + ",\n       CAST(" + " + ".join(bads) + " AS INTEGER) AS bad_fields"


TYPED_CSV = f"""typed_csv AS (
SELECT src_file, row_no,
       {_duck_typed_csv()}
FROM event_csv_rows)"""

TYPED_CSV_EVENTS_SQL = f"WITH {TYPED_CSV} SELECT * FROM typed_csv"


def csv_event_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact CSV rows to the eleven query-table fields, write them as fully quoted CSV, read them back."""
    out = out_dir or scratch_dir(spark, "compact_csv")
    compact = filters.compact_rows(tables.event_csv_rows(spark, tables_dir)).select(
        "src_file", "row_no", *specs.COMPACT_FIELDS
    )
    write_quoted_csv(compact, out)
    schema = T.StructType(
        [T.StructField("src_file", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in specs.COMPACT_FIELDS]
    )
    return read_quoted_csv(spark, out, schema)


CSV_EVENT_COMPACTION_SQL = f"""SELECT src_file, row_no, {", ".join(specs.COMPACT_FIELDS)}
FROM event_csv_rows WHERE artist IS NOT NULL AND artist <> ''"""


def compact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of compact CSV event records (records, not text lines; no header)."""
    compact = filters.compact_rows(tables.event_csv_rows(spark, tables_dir))
    return compact.agg(F.count(F.lit(1)).alias("rows"))


COMPACT_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM event_csv_rows WHERE artist IS NOT NULL AND artist <> ''"


# ---- catalogue staging ---------------------------------------------------------------------------


def stage_songs_truncated(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage catalogue records: text cut to 256 bytes on a character boundary, numbers to whole numbers."""
    out = out_dir or scratch_dir(spark, "stage_songs")
    staged = staging.stage_song_records(tables.song_records(spark, tables_dir))
    staged.write.mode("overwrite").parquet(f"{out}/staging_songs")
    return spark.read.parquet(f"{out}/staging_songs")


# ---- accounting ----------------------------------------------------------------------------------


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input file with its rows, the rows that could be read and the plays among them."""
    date = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")

    logs = tables.play_log(spark, tables_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_play("page")).alias("plays")
    ).select("src_file", F.lit("play_log").alias("source"), "rows", F.col("rows").alias("readable"), "plays")

    v = staging.parsed("value")
    lines = tables.log_lines(spark, tables_dir).select("src_file", v.alias("_v"))
    ok = staging.is_object(F.col("_v"))
    page = F.when(F.schema_of_variant(F.variant_get("_v", "$.page", "variant")) == F.lit("STRING"),
                  F.try_variant_get("_v", "$.page", "string"))
    raw = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("readable"),
        F.count_if(ok & is_play(page)).alias("plays"),
    ).select("src_file", F.lit("log_lines").alias("source"), "rows", "readable", "plays")

    songs = tables.song_records(spark, tables_dir).groupBy("src_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "src_file", F.lit("song_records").alias("source"), "rows", F.col("rows").alias("readable"),
        F.lit(0).cast("long").alias("plays"),
    )
    allf = logs.unionByName(raw).unionByName(songs)
    file_date = F.when(F.col("source") != F.lit("song_records"), date)
    return allf.select("src_file", "source", file_date.alias("file_date"), "rows", "readable", "plays")


FILE_MANIFEST_SQL = f"""SELECT src_file, 'play_log' AS source,
       TRY_CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
       count(*) AS rows, count(*) AS readable, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log GROUP BY src_file
UNION ALL
SELECT src_file, 'log_lines', TRY_CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE),
       count(*), count(*) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok AND page_type = 'VARCHAR' AND page = 'NextSong')
FROM (SELECT src_file, {VALID_LINE} AS ok,
             CASE WHEN {VALID_LINE} THEN json_type(value, '$.page') END AS page_type,
             CASE WHEN {VALID_LINE} THEN value->>'$.page' END AS page FROM log_lines)
GROUP BY src_file
UNION ALL
SELECT src_file, 'song_records', CAST(NULL AS DATE), count(*), count(*), CAST(0 AS BIGINT)
FROM song_records GROUP BY src_file"""


# ---- conformed events ----------------------------------------------------------------------------

CONFORMED_COLUMNS = ["source", "session_id", "item_in_session", "ts", "user_id", "page", "song", "artist", "length",
                     "level"]


def _conform(df: DataFrame, source: str, user_id) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", user_id.alias("user_id"),
        "page", "song", "artist", "length", "level",
    )


def conformed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event table from the typed log, the raw JSON lines and the raw CSV rows, with a source tag.

    Only the table's own columns are typed and gathered by event. Rows of one file and number are copies, so no other
    column is needed to choose between them.
    """
    key, values = ["sessionId", "itemInSession"], ["artist", "length", "level", "page", "song", "ts"]
    keyed = F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()

    log = dedup.distinct_events(tables.play_log(spark, tables_dir).where(keyed), [*values, "userId"])
    staged, _ = staging.stage_log_lines(tables.log_lines(spark, tables_dir))
    lines = merge.first_per_key(staged.where(keyed), key, ["src_file", "line_no"], [*key, *values, "userId"])
    csv_raw = tables.event_csv_rows(spark, tables_dir).withColumn("_user", digits_int("userId"))
    typed = staging.cast_csv_events(csv_raw, carry=["_user"])
    last_csv = merge.last_per_key(typed.where(keyed), key, ["src_file", "row_no"], [*key, *values, "_user"])

    return (
        _conform(log, "play_log", digits_int("userId"))
        .unionByName(_conform(lines, "log_lines", digits_int("userId")))
        .unionByName(_conform(last_csv, "event_csv_rows", F.col("_user")))
    )


CONFORMED_EVENTS_SQL = f"""WITH {STAGED_LINES},
{TYPED_CSV},
csv_user AS (SELECT src_file, row_no, CASE WHEN regexp_full_match(userId, '[0-9]+')
                    THEN TRY_CAST(userId AS INTEGER) END AS user_id FROM event_csv_rows),
{q.distinct_events('artist', 'length', 'level', 'page', 'song', 'ts', 'userId')},
log AS (SELECT * FROM events WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL),
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY src_file,
          line_no) rn FROM staged_lines WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1),
csv AS (SELECT * FROM (SELECT t.*, u.user_id, row_number() OVER (PARTITION BY sessionId, itemInSession
        ORDER BY t.src_file DESC, t.row_no DESC) rn FROM typed_csv t JOIN csv_user u USING (src_file, row_no)
        WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1)
SELECT 'play_log' AS source, sessionId AS session_id, itemInSession AS item_in_session, ts,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       page, song, artist, length, level FROM log
UNION ALL
SELECT 'log_lines', sessionId, itemInSession, ts,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END,
       page, song, artist, length, level FROM lines
UNION ALL
SELECT 'event_csv_rows', sessionId, itemInSession, ts, user_id, page, song, artist, length, level FROM csv"""
