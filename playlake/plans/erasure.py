"""Erase listeners who have left from every table that knows them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import DIGITS
from playlake.operators.spread import is_broadcast, spread_join
from playlake.session import scratch_dir
from playlake.sinks import releases
from playlake.sources import tables
from playlake.sources.staging import is_object, parsed

LEFT_PAGE = "Cancellation Confirmed"
ERASED = "erased_listeners"


def _plain(digits: Column) -> Column:
    return F.regexp_replace(digits, "^0+(?=.)", "")


def _text_ids(text: str) -> Column:
    """The id that a text of digits names, as an array; of any length, without leading zeros."""
    return F.when(F.col(text).rlike(DIGITS), F.array(_plain(F.col(text)))).otherwise(F.array().cast("array<string>"))


def _line_ids(line: Column) -> Column:
    """Ids under every top-level key of a JSON object that spells userId, in whatever case."""
    entries = F.map_entries(F.try_variant_get(line, "$", "map<string,variant>"))

    def one(entry: Column) -> Column:
        text, kind = F.try_variant_get(entry["value"], "$", "string"), F.schema_of_variant(entry["value"])
        number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when((kind == "STRING") & text.rlike(DIGITS) | number & text.rlike(r"^-?[0-9]+\z"), _plain(text))

    found = F.filter(F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == "userid"), one), lambda i: i.isNotNull())
    return F.when(is_object(line), found)


def _with_ids(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table's rows with ``_ids``, all ids that a row has, and ``_session``."""
    rows = tables.read_table(spark, tables_dir, table)
    if table == "known_users":
        return rows.withColumns({"_ids": F.array(F.col("user_id").cast("string")), "_session": F.lit(None).cast("string")})
    if table == "log_lines":
        line = rows.withColumn("_line", parsed("value"))
        session = F.when(is_object(F.col("_line")), F.try_variant_get("_line", "$.sessionId", "string"))
        return line.withColumns({"_ids": _line_ids(F.col("_line")), "_session": session}).drop("_line")
    return rows.withColumns({"_ids": _text_ids("userId"), "_session": F.col("sessionId").cast("string")})


TABLES = ("play_log", "log_lines", "event_csv_rows", "known_users")


def without_listeners(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows (with ``_ids`` and ``_session``) that neither have an erased ``user_id`` nor belong to one by their session.

    A row without any id, such as one from before the login, goes if its session has a row with an erased id. So each
    row has one key to look up: its ids, or else its session. The keys to remove are written down first: the erased
    listeners and the sessions in which they also have rows without id. If these are few, they are sent to the rows. If
    not, both are dealt over tasks, the rows of very active listeners over several.
    """
    held = rows.withColumn("_ids", F.coalesce(F.array_join(F.array_sort(F.array_distinct("_ids")), " "), F.lit("")))
    by_session, without_id = F.concat(F.lit("session "), "_session"), F.col("_ids") == ""
    seen = held.select("_ids", "_session").distinct().withColumn("user_id", F.explode(F.split("_ids", " "))).join(
        erased.withColumn("_erased", F.lit(True)), "user_id", "left")
    looked_up = F.array(F.struct(F.col("_ids").alias("_key"), F.lit(True).alias("_used")),
                        F.struct(by_session.alias("_key"), without_id.alias("_used")))
    keys = seen.select("_erased", F.inline(looked_up)).groupBy("_key").agg(F.bool_or("_erased").alias("_gone"), F.bool_or("_used").alias("_used")).where(
        "_key IS NOT NULL AND _gone AND _used").select("_key")
    folder = scratch_dir(rows.sparkSession, "erased_keys")
    keys.write.parquet(folder)
    keys = rows.sparkSession.read.parquet(folder)
    keyed = held.withColumn("_key", F.when(without_id, by_session).otherwise(F.col("_ids")))
    kept = keyed.join(keys, "_key", "left_anti") if is_broadcast(keys) else spread_join(keyed, keys, ["_key"], "left_anti")
    return kept.drop("_ids", "_session", "_key")


def listener_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all four tables without the listeners who confirmed a cancellation, and report what was removed.

    The tables become one release under ``out_dir``, so readers see either all of them with these listeners or none. The
    listeners are written down first: a run that takes up a stopped one erases the same, whatever has arrived since.
    """
    root = out_dir or scratch_dir(spark, "erasure")
    number = releases.last_release(spark, root) + 1
    done = releases.written_tables(spark, root, number)
    if ERASED not in done:
        left = tables.play_log(spark, tables_dir).where(F.col("page") == LEFT_PAGE).select(F.explode(_text_ids("userId")).alias("user_id"))
        done[ERASED] = releases.add_table(left.distinct(), root, number, ERASED)
    erased = spark.read.parquet(done[ERASED])
    for table in TABLES:
        if table not in done:
            done[table] = releases.add_table(without_listeners(_with_ids(spark, tables_dir, table), erased), root, number, table)
    releases.complete(spark, root, number)

    def counted(table: str) -> DataFrame:
        kept = spark.read.parquet(done[table]).agg(F.count(F.lit(1)).alias("kept_rows"))
        rows = tables.read_table(spark, tables_dir, table).agg(F.count(F.lit(1)).alias("rows"))
        return kept.join(rows).select(F.lit(table).alias("table_name"), (F.col("rows") - F.col("kept_rows")).alias("removed_rows"), "kept_rows")

    return reduce(DataFrame.unionByName, map(counted, TABLES))
