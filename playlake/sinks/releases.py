"""Several tables that change together, on plain Parquet.

A release gives new content to a set of tables. Each table is written to a folder of its own and recorded under
``_releases`` once it is whole; one last record, which names no table, completes the release. Readers use complete
releases only, so all tables change at the same moment. A release that was stopped stays open: whoever goes on with it
finds the tables already written and writes the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sinks.tables import path_exists

_RECORD = "number long, table_name string, folder string"


def _records(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_releases"
    return spark.read.schema(_RECORD).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _RECORD)


def _record(spark: SparkSession, root: str, number: int, table: str | None, folder: str | None) -> None:
    spark.createDataFrame([(number, table, folder)], _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/_releases")


def last_release(spark: SparkSession, root: str) -> int:
    """Number of the last complete release; 0 if there is none."""
    return _records(spark, root).where(F.col("table_name").isNull()).agg(F.max("number")).first()[0] or 0


def written_tables(spark: SparkSession, root: str, number: int) -> dict[str, str]:
    """Folders of the tables that a release, complete or not, has so far."""
    rows = _records(spark, root).where((F.col("number") == number) & F.col("table_name").isNotNull())
    return {r["table_name"]: r["folder"] for r in rows.collect()}  # a row per table


def add_table(df: DataFrame, root: str, number: int, table: str) -> str:
    """Write a table's content for a release and return its folder."""
    folder = f"{root}/{table}/release={number}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    _record(df.sparkSession, root, number, table, folder)
    return folder


def complete(spark: SparkSession, root: str, number: int) -> None:
    """Make all tables of a release visible."""
    _record(spark, root, number, None, None)


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table's rows in the last complete release; None if it isn't part of one."""
    folder = written_tables(spark, root, last_release(spark, root)).get(table)
    return spark.read.parquet(folder) if folder else None
