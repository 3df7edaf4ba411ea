"""Export to a relational database over JDBC, in parallel batches.

Each task opens one connection and inserts its rows in batches of ``batch_size``; ``partitions``
bounds the number of concurrent connections. Replacing a table truncates it (keeping its
definition) rather than dropping it, so a re-run replaces the content instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 partitions: int = 8, batch_size: int = 10_000, replace: bool = True) -> None:
    """Write ``df`` to ``table`` at ``url``; with ``replace`` the table's previous rows are removed."""
    props = dict(properties or {})
    props.update({"batchsize": str(batch_size), "numPartitions": str(partitions)})
    if replace:
        props["truncate"] = "true"
    df.repartition(partitions).write.jdbc(url, table, mode="overwrite" if replace else "append", properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
