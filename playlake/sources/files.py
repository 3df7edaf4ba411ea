"""Readers for raw input files as they land: song JSON records, JSON-lines logs, event CSV files.

All readers declare their schema, so no inference job runs and types cannot drift between files,
and record the file each row came from as ``src_file`` (from the ``_metadata`` column, so the
path is as stored, not re-encoded). Paths may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import specs

JSON_FILES = "*.json"
CSV_FILES = "*.csv"


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn("src_file", F.col("_metadata.file_path"))


def scan_song_json(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue record per ``*.json`` file found at any depth under ``root``."""
    df = (spark.read.schema(specs.SONG_SCHEMA)
          .options(recursiveFileLookup="true", pathGlobFilter=JSON_FILES, multiLine="true", mode="PERMISSIVE")
          .json(root))
    return _with_source(df).select(*[f.name for f in specs.SONG_RECORD_SCHEMA.fields])


def scan_log_json(spark: SparkSession, root: str) -> DataFrame:
    """One event per line of every ``*.json`` file under ``root``; ``userId`` is read as text so that
    ``7``, ``"7"`` and ``""`` all survive the scan."""
    df = (spark.read.schema(specs.EVENT_SCHEMA)
          .options(recursiveFileLookup="true", pathGlobFilter=JSON_FILES, mode="PERMISSIVE")
          .json(root))
    return _with_source(df).select(*specs.PLAY_LOG_COLUMNS)


def scan_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every ``*.csv`` file under ``root``, each file's header skipped, fields by position as text.

    Quoted fields may hold commas, doubled quotes and newlines; outer spaces are kept. Concatenating
    the files is the only set operation of the raw CSV input.
    """
    df = (spark.read.schema(specs.CSV_EVENT_SCHEMA)
          .options(header="true", quote='"', escape='"', multiLine="true", recursiveFileLookup="true",
                   pathGlobFilter=CSV_FILES, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   encoding="UTF-8", enforceSchema="true", nullValue="", emptyValue="")
          .csv(root))
    return _with_source(df).select("src_file", *specs.CSV_EVENT_FIELDS)


def scan_parquet_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """A partitioned Parquet table read back with a declared schema, so that partition values keep
    their declared types (an id of digits stays text)."""
    return spark.read.schema(schema).parquet(path)


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` matching ``glob``, with its size; file contents are not read."""
    df = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=glob).load(root)
    return df.select(F.col("_metadata.file_path").alias("src_file"), F.col("length").alias("bytes"))
