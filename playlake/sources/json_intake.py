"""Take in JSON files whose keys nobody has listed, and whose types differ from file to file."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources.staging import is_object, parsed

_CASE = "spark.sql.caseSensitive"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Let columns that differ only in case stand beside each other, when such a table is written or read."""
    old = spark.conf.get(_CASE)
    spark.conf.set(_CASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_CASE, old)


def _objects(spark: SparkSession, pattern: str) -> DataFrame:
    """The top-level entries of each line that is a JSON object, as a map, with its file."""
    lines = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("file"), parsed("value").alias("line"))
    return lines.where(is_object(F.col("line"))).select("file", F.try_variant_get("line", "$", "map<string,variant>").alias("entries"))


def found_columns(objects: DataFrame) -> DataFrame:
    """Per key: the one type that fits its values in all files, and how many values and files have it."""
    kinds = objects.select("file", F.explode("entries").alias("column_name", "value")).select(
        "file", "column_name", F.schema_of_variant("value").alias("kind")).where("kind <> 'VOID'")
    kind = F.col("kind")
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    per_file = kinds.groupBy("column_name", "file").agg(
        F.count(F.lit(1)).alias("n"), F.every(kind == "BOOLEAN").alias("booleans"), F.every(kind == "BIGINT").alias("whole"),
        F.every(number).alias("numbers"))
    types = (F.when(F.every("booleans"), "boolean").when(F.every("whole"), "bigint").when(F.every("numbers"), "double").otherwise("string"))
    typed = per_file.groupBy("column_name").agg(types.alias("data_type"), F.sum("n").alias("non_null_values"), F.count(F.lit(1)).alias("files"))
    names = objects.select(F.explode(F.map_keys("entries")).alias("column_name")).distinct()
    return names.join(typed, "column_name", "left").select(
        "column_name", "data_type", F.coalesce("non_null_values", F.lit(0)).alias("non_null_values"), F.coalesce("files", F.lit(0)).alias("files"))


def _column(name: str, kind: str | None) -> Column:
    value = F.try_element_at("entries", F.lit(name))
    return F.try_variant_get(value, "$", kind or "string").alias(name)


def load_json_files(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """Write all JSON objects of the files that match a path pattern as one table, and report its columns.

    In the pattern, * is any run of characters but /. Each line that is a JSON object becomes a row, others are left out. Every
    top-level key becomes a column of exactly that name, NULL where a row lacks it. Values of different types
    become numbers if all are, else text. Names that differ only in case are two columns: read the table inside :func:`exact_names`.
    """
    objects = _objects(spark, pattern)
    found = found_columns(objects)
    columns = [tuple(r) for r in found.orderBy("column_name").collect()]  # a row per column of the new table
    if columns:
        with exact_names(spark):
            objects.select([_column(name, kind) for name, kind, _, _ in columns]).write.parquet(out_dir)
    return spark.createDataFrame(columns, found.schema)
