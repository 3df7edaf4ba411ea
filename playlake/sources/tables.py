"""Read the input tables that land as Parquet under one folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake import specs

_SCHEMAS = {
    "play_log": specs.PLAY_LOG_SCHEMA,
    "song_records": None,
    "log_lines": None,
    "event_csv_rows": None,
    "known_users": specs.KNOWN_USERS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def play_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log").select(*specs.PLAY_LOG_COLUMNS)


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_records")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def event_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_csv_rows")


def known_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_users")
