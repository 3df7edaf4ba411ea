"""Raw folders become the input tables; all files here are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F
from playlake.plans import graph, model
from playlake.sinks.files import read_quoted_csv, write_quoted_csv


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_text_that_looks_like_the_null_marker_survives_csv(spark, scratch):
    rows = [("\\N",), ("\\\\N",), ("\\",), (None,), ("",), ("a\\N",)]
    df = spark.createDataFrame(rows, "t string")
    write_quoted_csv(df, f"{scratch}/csv")
    assert sorted(map(repr, read_quoted_csv(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(repr, df.collect()))


def test_model_is_filled_described_and_dropped(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    got = {(r.table_name, r.column_name): r for r in model.star_model_setup(spark, sf001).collect()}
    fact = model.loads.upsert_star_load(spark, sf001)
    assert got["songplays", "songplay_id"].non_null_values == fact.count()
    assert got["songplays", "song_id"].non_null_values == fact.where("song_id IS NOT NULL").count()
    assert {t for t, _ in got} == set(model.MODEL)
    assert spark.catalog.databaseExists("kept") and not spark.catalog.databaseExists(model.DATABASE)


def test_model_refuses_a_database_with_other_tables(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken")
    spark.sql("CREATE TABLE IF NOT EXISTS taken.mine (x int) USING parquet")
    with pytest.raises(ValueError):
        model.star_model_setup(spark, sf001, "taken")
    assert spark.catalog.tableExists("taken.mine")


def test_each_week_is_ranked_as_if_alone(spark, sf001):
    ranked = graph.artist_transition_rank_by_week(spark, sf001)
    week = ranked.agg(F.min("week_start")).first()[0]
    got = {r.artist: r.score for r in ranked.where(F.col("week_start") == week).collect()}
    log = spark.read.parquet(f"{sf001}/play_log.parquet").where(
        F.to_date(F.timestamp_millis("ts")).between(F.lit(week), F.date_add(F.lit(week), 6)) & (F.col("page") == "NextSong"))
    plays = log.groupBy("sessionId", "itemInSession").agg(F.min("artist").alias("artist")).where("artist IS NOT NULL")
    alone = {r.artist: r.score for r in graph.rank_nodes(*graph.moves(plays, [])).collect()}
    assert got.keys() == alone.keys() and all(abs(got[a] - alone[a]) < 1e-9 for a in alone)
