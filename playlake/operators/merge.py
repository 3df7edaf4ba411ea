"""Keyed merges: first-wins inserts, last-wins upserts and the users level update.

Each merge takes an explicit total order, because neither file listings nor Spark scans promise
one. Winners are picked with a grouped ``min``/``max`` over a struct whose leading fields are the
order: the aggregate is combined map-side, so a key holding a large share of the rows is reduced
in every task before the shuffle rather than sorted whole in one task as a window would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: list[str], order: list[str], cols: list[str], fn) -> DataFrame:
    payload = [c for c in cols if c not in key]
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload])
    best = df.groupBy(*key).agg(fn(packed).alias("_w"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in payload])


def first_per_key(df: DataFrame, key: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the lowest ``order`` per key (ties broken by the remaining columns)."""
    cols = cols or df.columns
    return _pick(df, key, order, cols, F.min).select(*cols)


def last_per_key(df: DataFrame, key: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the highest ``order`` per key, as an upsert applied in that order leaves it."""
    cols = cols or df.columns
    return _pick(df, key, order, cols, F.max).select(*cols)


def insert_ignore(existing: DataFrame | None, batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing rows stay, then the first new row per new key.

    The result has the existing table's columns (the batch's when there is no table yet).
    """
    firsts = first_per_key(
        batch if existing is None else batch.join(existing.select(*key), on=key, how="left_anti"),
        key, order, batch.columns)
    if existing is None:
        return firsts
    return existing.unionByName(firsts.select(*existing.columns))


def upsert_last(existing: DataFrame | None, batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Last write wins: existing rows rank before the batch, the batch in ``order``."""
    cols = [c for c in batch.columns if c not in order]
    staged = batch.withColumn("_gen", F.lit(1))
    if existing is not None:
        old = existing.select(*cols)
        for c in order:
            old = old.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        staged = old.withColumn("_gen", F.lit(0)).unionByName(staged)
    return last_per_key(staged, key, ["_gen", *order], cols + ["_gen", *order]).select(*cols)


def users_level_merge(existing: DataFrame, plays: DataFrame, order: list[str]) -> DataFrame:
    """Merge plays into a users table: one row per user_id.

    Names and gender come from the existing row when the user is there, else from the user's first
    play; level comes from the user's last play, else stays as it was. ``plays`` carries
    ``user_id, first_name, last_name, gender, level`` and the ``order`` columns.
    """
    o = [F.col(c) for c in order]
    per_user = plays.groupBy("user_id").agg(
        F.min(F.struct(*o, F.struct("first_name", "last_name", "gender").alias("v"))).alias("_first"),
        F.max(F.struct(*o, F.col("level").alias("v"))).alias("_last"),
    ).select(
        "user_id",
        F.col("_first.v.first_name").alias("p_first_name"),
        F.col("_first.v.last_name").alias("p_last_name"),
        F.col("_first.v.gender").alias("p_gender"),
        F.col("_last.v").alias("p_level"),
        F.lit(True).alias("_played"),
    )
    ex = existing.select(
        F.col("user_id").cast("long").alias("user_id"), "first_name", "last_name", "gender", "level",
        F.lit(True).alias("_known"),
    )
    j = ex.join(per_user.withColumn("user_id", F.col("user_id").cast("long")), "user_id", "full_outer")
    known = F.col("_known").isNotNull()
    return j.select(
        "user_id",
        F.when(known, F.col("first_name")).otherwise(F.col("p_first_name")).alias("first_name"),
        F.when(known, F.col("last_name")).otherwise(F.col("p_last_name")).alias("last_name"),
        F.when(known, F.col("gender")).otherwise(F.col("p_gender")).alias("gender"),
        F.when(F.col("_played").isNotNull(), F.col("p_level")).otherwise(F.col("level")).alias("level"),
    )
