"""Query tables laid out for key lookups, which can be opened again from their folder alone.

A table keyed by a partition key and a clustering key is stored in hash buckets of the partition key, each sorted by
partition key, then clustering key. A lookup computes the bucket of its key and reads that one folder; the sort lets
Parquet row-group statistics skip the rest. (Spark's own bucketed tables are not used: a plain filter does not
prune their buckets.) Keys, write order, number of buckets and columns are stored with the table, so that later runs look up and
merge rows without the data the table was built from.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.keys import hash_bucket
from playlake.operators.merge import last_per_key
from playlake.session import checkpointed
from playlake.sinks.files import many_file_write
from playlake.sinks.tables import path_exists, read_buckets, replace_buckets

BUCKET = "bucket"
_LAYOUT = "partition_key array<string>, clustering array<string>, write_order array<string>, buckets int, columns string"


@dataclass(frozen=True)
class Layout:
    """How a table is stored: it has one row for each partition and clustering key, the last in ``write_order``."""

    partition_key: list[str]
    clustering: list[str]
    write_order: list[str]
    buckets: int
    columns: str

    @property
    def key(self) -> list[str]:
        return [*self.partition_key, *(c for c in self.clustering if c not in self.partition_key)]


class KeyedTable:
    """A stored table. Every change is committed as a whole: a stop leaves the table old or new."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark, self.path, self.layout = spark, path, layout
        self.schema = StructType.fromDDL(layout.columns)

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows with their bucket, or those of some buckets."""
        found = read_buckets(self.spark, self.path, buckets)
        return self.spark.createDataFrame([], self.schema.add(BUCKET, "int")) if found is None else found

    def lookup(self, **key) -> DataFrame:
        """Rows with this partition key, and clustering key values if given. One bucket is read, nothing written."""
        typed = {c: F.lit(v).cast(self.schema[c].dataType) for c, v in key.items()}  # the hash depends on the type
        bucket = hash_bucket([typed[c] for c in self.layout.partition_key], self.layout.buckets)
        found = self.rows([self.spark.range(1).select(bucket).first()[0]])
        for c, v in typed.items():
            found = found.where(F.col(c) == v)
        return found.drop(BUCKET)

    def merge(self, rows: DataFrame) -> tuple[int, int]:
        """Apply rows in write order: an equal key's later row replaces the earlier one, whichever came first.

        Only buckets that get rows are rewritten, and merging the same rows again changes nothing. Returns how many keys
        were new and how many were there before.
        """
        key, order, columns = self.layout.key, self.layout.write_order, self.schema.fieldNames()
        new = last_per_key(rows.select(columns), key, order).withColumn(BUCKET, hash_bucket(self.layout.partition_key, self.layout.buckets))
        new = checkpointed(new)
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        if not touched:
            return 0, 0
        stored = self.rows(touched)
        both = new.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0)))
        replaced = both.groupBy(*key).agg(F.sum("_new").alias("n"), F.count(F.lit(1)).alias("rows")).where("n > 0 AND rows > 1").count()
        merged = last_per_key(both.drop("_new"), key, order)
        self._replace(merged)
        return new.count() - replaced, replaced

    def _replace(self, rows: DataFrame) -> None:
        # The hint gathers a bucket's rows, but lets a very large partition key spread over several files.
        laid = rows.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *self.layout.key)
        with many_file_write(self.spark):
            replace_buckets(laid, self.path)

    def report(self) -> DataFrame:
        """Per bucket: files, rows, distinct partition keys and the first and last key."""
        named = self.rows().withColumn("_file", F.input_file_name())
        return named.groupBy(BUCKET).agg(
            F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*self.layout.partition_key).alias("partition_keys"),
            F.min(F.struct(*self.layout.key)).alias("first_key"), F.max(F.struct(*self.layout.key)).alias("last_key")).orderBy(BUCKET)


def open_table(spark: SparkSession, path: str) -> KeyedTable | None:
    """The table stored at ``path``; None if there is none."""
    if not path_exists(spark, f"{path}/_layout/_SUCCESS"):
        return None
    return KeyedTable(spark, path, Layout(**spark.read.schema(_LAYOUT).parquet(f"{path}/_layout").first().asDict()))


def create_table(rows: DataFrame, path: str, partition_key: list[str], clustering: list[str], write_order: list[str],
                 buckets: int) -> KeyedTable:
    """Store rows that have one for each key as a new table; ``write_order`` columns decide between rows merged later."""
    spark = rows.sparkSession
    layout = Layout(partition_key, clustering, write_order, buckets, rows.schema.toDDL())
    table = KeyedTable(spark, path, layout)
    table._replace(rows.withColumn(BUCKET, hash_bucket(partition_key, buckets)))
    spark.createDataFrame([tuple(asdict(layout).values())], _LAYOUT).coalesce(1).write.parquet(f"{path}/_layout")
    return table
