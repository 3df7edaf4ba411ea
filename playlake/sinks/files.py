"""File sinks and the matching readers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make a write and a read an exact round trip: every field quoted, quotes
# doubled, no trimming of outer spaces, embedded newlines allowed. With every field quoted an empty
# field cannot also stand for NULL, so NULL is written as the conventional marker \N. Text that begins with a
# backslash gets a second one, so that it never reads as the marker.
NULL_MARKER = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with one header per file and every field quoted."""
    marked = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df)}
    df.withColumns(marked).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_quoted_csv` (or any quoted CSV) with a declared schema."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.withColumns({c: F.when(F.col(c).startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _texts(df)})


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


# Adaptive execution joins small shuffle partitions until there are about as many as cores. A write of many directories
# costs per file, not per byte, so a small table spread over thousands of them is written by all tasks there are.
_COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def many_file_write(spark: SparkSession):
    """Let adaptive execution keep small partitions for the duration of one partitioned write."""
    old = spark.conf.get(_COALESCE_KEY, None)
    spark.conf.set(_COALESCE_KEY, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_COALESCE_KEY)
        else:
            spark.conf.set(_COALESCE_KEY, old)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                  ordered: bool = False, cluster_by: list[str] | None = None) -> None:
    """Write a Parquet table, partitioned by directory when ``partition_by`` is given.

    Rows are clustered by the partition columns with a ``rebalance`` hint so that each directory
    gets few files, while adaptive execution splits a partition value that holds a large share of
    the rows over several tasks instead of one. Rows that a join made many of and left ``ordered`` by these columns are
    written where they are, as moving or sorting them could take far more disk than the table. Many small directories
    below a few common ones are written faster when ``cluster_by`` names only the upper columns: a task then makes their
    directories once.
    """
    if partition_by and ordered:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    elif partition_by:
        with many_file_write(df.sparkSession):
            df.hint("rebalance", *(cluster_by or partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
