"""Writes of small tables into many directories."""

from pathlib import Path

from playlake.sinks.files import write_parquet


def test_all_tasks_share_the_folders_and_each_upper_folder_is_made_by_one(spark, scratch):
    songs = spark.range(400).selectExpr("id", "concat('A', id % 40) AS artist_id", "id % 10 + id DIV 200 AS year")
    write_parquet(songs, f"{scratch}/songs", ["artist_id", "year"], cluster_by=["artist_id"])
    writers: dict[str, set[str]] = {}
    for file in Path(scratch).glob("songs/*/*/part-*"):
        writers.setdefault(file.parts[-3], set()).add(file.name[:10])
    assert len(writers) == 40 and all(len(w) == 1 for w in writers.values())
    assert len(set.union(*writers.values())) == 4
    assert spark.read.parquet(f"{scratch}/songs").count() == 400
