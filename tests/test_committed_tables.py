"""Tables survive a stop at any point of a write, and small inputs at the edges. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from playlake.plans import graph
from playlake.sinks import tables


def rows(df):
    return sorted(map(tuple, df.select("k", "v").collect()))


def test_unfinished_version_is_never_read(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    tables.write_next_version(first, scratch)
    first.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/version=1")
    assert rows(tables.read_current(spark, scratch)) == [(1, "a"), (2, "b")]
    assert tables.write_next_version(first.where("k = 2"), scratch) == 2
    assert rows(tables.read_current(spark, scratch)) == [(2, "b")]


def test_uncommitted_buckets_leave_the_table_as_it_was(spark, scratch):
    assert tables.read_buckets(spark, scratch) is None
    start = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], "k int, v string, bucket int")
    tables.replace_buckets(start, scratch)
    start.withColumn("v", F.lit("half")).write.partitionBy("bucket").parquet(f"{scratch}/write=stopped")
    assert rows(tables.read_buckets(spark, scratch)) == [(1, "a"), (2, "b")]
    tables.replace_buckets(start.where("k = 2").withColumn("v", F.lit("new")), scratch)
    assert rows(tables.read_buckets(spark, scratch)) == [(1, "a"), (2, "new")]
    assert rows(tables.read_buckets(spark, scratch, [0])) == [(1, "a")]


def test_ranking_must_converge(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "artist string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("b", "a", 1)], "src string, dst string, w long")
    with pytest.raises(RuntimeError, match="still change"):
        graph.rank_nodes(nodes, edges, max_iter=2)
