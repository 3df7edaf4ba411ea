"""Set up the whole data model in the catalog: typed tables, filled, described and dropped again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playlake.plans import dimensions, loads, query_tables
from playlake.session import checkpointed, scratch_dir
from playlake.sinks import catalog

DATABASE = "playlake_model"
GENERATED_ID = "songplay_id"
MODEL = {
    "songplays": loads.upsert_star_load,
    "users": dimensions.users_upsert_level,
    "songs": dimensions.songs_insert_ignore,
    "artists": dimensions.artists_insert_ignore,
    "time": dimensions.time_per_play,
    "plays_by_session": query_tables.plays_by_session,
    "plays_by_user_session": query_tables.plays_by_user_session,
    "listeners_by_song": query_tables.listeners_by_song,
}


def star_model_setup(spark: SparkSession, tables_dir: str, database: str = DATABASE) -> DataFrame:
    """Create the model's database and tables, fill them, and report each column's type and values.

    All tables exist, empty and typed, before the first insert. Tables and database are dropped at the end, also
    after a failure. A database that holds any table not of the model is refused, not dropped.
    """
    catalog.refuse_foreign_tables(spark, database, list(MODEL))
    before = spark.catalog.currentDatabase()
    rows = {name: job(spark, tables_dir) for name, job in MODEL.items()}
    try:
        catalog.reset_namespace(spark, database, drop_existing=True)
        catalog.create_tables(spark, scratch_dir(spark, "model"), {name: df.schema for name, df in rows.items()}, database)
        for name, df in rows.items():
            generated = GENERATED_ID if GENERATED_ID in df.columns else None
            catalog.insert_select(spark, df.drop(GENERATED_ID), f"{database}.{name}", generated)
        described = [catalog.describe_table(spark, database, name) for name in rows]
        return checkpointed(reduce(DataFrame.unionByName, described))
    finally:
        catalog.drop_tables(spark, list(rows), database)
        spark.catalog.setCurrentDatabase(before)
        spark.sql(f"DROP DATABASE IF EXISTS `{database}`")
