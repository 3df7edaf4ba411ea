"""Table-level writes on plain Parquet: committed batch appends and versioned replacements.

Plain Parquet has no transactions, so loads that must survive a stop use two small conventions:

* batch appends write rows under a fresh ``load_id`` partition and then record the load in a
  ``_loads`` ledger; readers see only recorded loads, so a half-written batch is invisible and a
  re-run simply writes a new batch;
* replacements of a table that the new content is computed from (an upsert) write a new
  ``version=N`` directory and readers take the highest committed version, so the job never
  overwrites the files it is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_ID = "load_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def new_load_id() -> str:
    return uuid.uuid4().hex


def committed_loads(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/_loads"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def append_batch(df: DataFrame, root: str, table: str, load_id: str) -> None:
    """Write the batch's rows of ``table`` under its load partition (invisible until committed)."""
    df.withColumn(LOAD_ID, F.lit(load_id)).write.mode("append").partitionBy(LOAD_ID).parquet(f"{root}/{table}")


def commit_load(spark: SparkSession, root: str, load_id: str, files: DataFrame) -> None:
    """Record a load and the input files it covered; this makes its batches visible."""
    files.select("src_file").distinct().withColumn(LOAD_ID, F.lit(load_id)).write.mode("append").parquet(
        f"{root}/_loads")


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from committed loads only."""
    loads = committed_loads(spark, root)
    if loads is None or not path_exists(spark, f"{root}/{table}"):
        return None
    ids = loads.select(LOAD_ID).distinct()
    return spark.read.parquet(f"{root}/{table}").join(ids, LOAD_ID, "left_semi").drop(LOAD_ID)


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    loads = committed_loads(spark, root)
    return None if loads is None else loads.select("src_file").distinct()


def _versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of all versions under ``base``, finished or not."""
    if not path_exists(spark, base):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def current_version(spark: SparkSession, base: str) -> int | None:
    """The highest version whose write was finished, which Spark records in a ``_SUCCESS`` file."""
    done = [v for v in _versions(spark, base) if path_exists(spark, f"{base}/version={v}/_SUCCESS")]
    return done[-1] if done else None


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    v = current_version(spark, base)
    return None if v is None else spark.read.parquet(f"{base}/version={v}")


def write_next_version(df: DataFrame, base: str) -> int:
    """Write ``df`` as the next version of the table at ``base`` and return its number.

    A version that an earlier run left unfinished keeps its number and is never read.
    """
    nxt = max(_versions(df.sparkSession, base), default=-1) + 1
    df.write.parquet(f"{base}/version={nxt}")
    return nxt


def _bucket_writes(spark: SparkSession, target: str) -> dict[int, tuple[int, str]]:
    """Per bucket the number and folder of its last committed write; a row per bucket reaches the driver."""
    if not path_exists(spark, f"{target}/_commits"):
        return {}
    log = spark.read.schema("bucket int, number long, folder string").parquet(f"{target}/_commits")
    last = log.groupBy("bucket").agg(F.max(F.struct("number", "folder")).alias("w")).collect()
    return {r["bucket"]: (r["w"]["number"], r["w"]["folder"]) for r in last}


def read_buckets(spark: SparkSession, target: str, buckets: list[int] | None = None) -> DataFrame | None:
    """Committed rows of a table kept in buckets, or of some of its buckets; None if there are none."""
    writes = _bucket_writes(spark, target)
    folders = [f"{target}/{folder}/bucket={b}" for b, (_, folder) in sorted(writes.items()) if buckets is None or b in buckets]
    return spark.read.option("basePath", target).parquet(*folders).drop("write") if folders else None


def replace_buckets(df: DataFrame, target: str) -> None:
    """Replace the buckets (column ``bucket``) that occur in ``df``, all or none of them.

    Rows go to a folder of their own; one small commit file then makes them the buckets' content. A stop before
    that leaves the table as it was, so rows that a merge has read are never lost.
    """
    spark = df.sparkSession
    number = max((n for n, _ in _bucket_writes(spark, target).values()), default=-1) + 1
    folder = f"write={uuid.uuid4().hex}"
    df.write.partitionBy("bucket").parquet(f"{target}/{folder}")
    written = spark.read.schema(df.schema).parquet(f"{target}/{folder}").select("bucket").distinct()
    rows = [(r["bucket"], number, folder) for r in written.collect()]
    spark.createDataFrame(rows, "bucket int, number long, folder string").coalesce(1).write.mode("append").parquet(
        f"{target}/_commits")
