"""Stored query tables: opened, merged into and looked up without the rows they were built from."""

import os

import pytest
from pyspark.sql import functions as F

from playlake.operators import keyed
from playlake.plans import query_tables
from playlake.sinks import keyed as keyed_sink
from playlake.sinks.keyed import open_table


def content(spark, root):
    return {t: sorted(map(repr, open_table(spark, f"{root}/{t}").rows().collect())) for t in keyed.TABLES}


def files_under(root):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(root) for f in files)


@pytest.fixture(params=["sf0.001", "odd"])
def halves(request, spark, tmp_path):
    """The tables of every other event file, all event rows, and the tables built from all of them."""
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], request.param, "event_csv_rows.parquet"))
    part = rows.where(F.pmod(F.hash("src_file"), F.lit(2)) == 0)
    part.write.parquet(f"{tmp_path}/half/event_csv_rows.parquet")
    rows.write.parquet(f"{tmp_path}/all/event_csv_rows.parquet")
    for name in ("half", "all"):
        query_tables.keyed_query_tables_load(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}_tables", buckets=4)
    return tmp_path, rows.where(F.pmod(F.hash("src_file"), F.lit(2)) != 0)


def test_merged_tables_equal_those_of_one_load(spark, halves):
    root, rest = halves
    first = query_tables.merge_event_rows(rest, f"{root}/half_tables").collect()
    assert content(spark, f"{root}/half_tables") == content(spark, f"{root}/all_tables")
    assert all(r.rows_before + r.inserted == r.rows_after and r.inserted > 0 for r in first)
    again = query_tables.merge_event_rows(rest, f"{root}/half_tables").collect()
    assert [(r.inserted, r.rows_after) for r in again] == [(0, r.rows_after) for r in first]
    assert [r.replaced for r in again] == [r.inserted + r.replaced for r in first]
    assert content(spark, f"{root}/half_tables") == content(spark, f"{root}/all_tables")


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, halves, monkeypatch):
    root, rest = halves
    before = content(spark, f"{root}/half_tables")

    def stop(df, target):
        df.write.partitionBy("bucket").parquet(f"{target}/write=stopped")
        raise InterruptedError

    monkeypatch.setattr(keyed_sink, "replace_buckets", stop)
    with pytest.raises(InterruptedError):
        query_tables.merge_event_rows(rest, f"{root}/half_tables")
    assert content(spark, f"{root}/half_tables") == before


def test_lookups_open_the_stored_table(spark, sf001, tmp_path):
    jobs = {"plays_by_session": query_tables.session_item_lookup, "plays_by_user_session": query_tables.user_session_playlist,
            "listeners_by_song": query_tables.song_listeners}
    for table, job in jobs.items():
        path = f"{tmp_path}/{table}"
        built = job(spark, sf001, table_dir=path).collect()
        files = files_under(path)
        again = job(spark, sf001, table_dir=path)
        assert again.collect() == built and len(built) > 0 and files_under(path) == files
    song = query_tables.song_listeners(spark, "no tables here", "a song nobody played", f"{tmp_path}/listeners_by_song")
    assert song.count() == 0
    one = open_table(spark, f"{tmp_path}/plays_by_session").lookup(session_id=1)
    assert len({os.path.dirname(f) for f in one.inputFiles()}) <= 1
