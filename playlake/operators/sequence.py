"""Previous-row values within a key, safe for keys that hold a large share of the rows.

A window partitioned by the key alone puts every row of a key into one task; a very active
listener or a very long session then becomes one huge sorted partition. Here each key is split
into ordered buckets (hours of event time, or blocks of session positions): rows look back within
their bucket through a window on ``(key, bucket)``, and the first row of a bucket takes the last
row of the key's previous non-empty bucket from a small per-bucket summary. The summary has one
row per key and bucket, so its own window is bounded by the number of buckets, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the key in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for example the hour of the first
    order column). Rows with equal ``order`` are ordered arbitrarily, so callers pass a total order.
    """
    b = df.withColumn("_bucket", bucket)
    o = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(*o)
    vals = F.struct(*[F.col(v) for v in values])
    b = b.withColumn("_prev", F.lag(vals).over(in_bucket))

    last_in_bucket = b.groupBy(*key, "_bucket").agg(F.max(F.struct(*o, vals.alias("_v"))).alias("_last"))
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    carry = last_in_bucket.select(
        *key, "_bucket", F.lag(F.col("_last._v")).over(by_bucket).alias("_carry")
    )
    joined = b.join(carry, on=[*key, "_bucket"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[v].alias(prefix + v) for v in values],
    )
    return out


def with_next(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
    prefix: str = "next_",
) -> DataFrame:
    """Mirror of :func:`with_previous`: the value on the following row of the key."""
    b = df.withColumn("_bucket", bucket)
    o = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(*o)
    vals = F.struct(*[F.col(v) for v in values])
    b = b.withColumn("_next", F.lead(vals).over(in_bucket))

    first_in_bucket = b.groupBy(*key, "_bucket").agg(F.min(F.struct(*o, vals.alias("_v"))).alias("_first"))
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    carry = first_in_bucket.select(
        *key, "_bucket", F.lead(F.col("_first._v")).over(by_bucket).alias("_carry")
    )
    joined = b.join(carry, on=[*key, "_bucket"], how="left")
    nxt = F.coalesce(F.col("_next"), F.col("_carry"))
    return joined.select(*[F.col(c) for c in df.columns], *[nxt[v].alias(prefix + v) for v in values])


def hour_bucket(ts: str = "ts") -> Column:
    """Hour of an epoch-ms column: a bucket that never decreases along event time."""
    return F.floor(F.col(ts) / F.lit(3_600_000))


def position_block(pos: str = "itemInSession", size: int = 512) -> Column:
    """Blocks of ``size`` consecutive positions: a bucket that never decreases along the position."""
    return F.floor(F.col(pos) / F.lit(size))


def with_running_max(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the running maximum of ``value`` over the key's rows up to and including this one.

    Split like :func:`with_previous`: a running window within ``(key, bucket)`` plus the maximum of
    all earlier buckets of the key, taken from the per-bucket summary.
    """
    b = df.withColumn("_bucket", bucket)
    o = [F.col(c) for c in order]
    upto = Window.partitionBy(*key, "_bucket").orderBy(*o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.max(value).over(upto))
    per_bucket = b.groupBy(*key, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*key, "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    joined = b.join(carry, on=[*key, "_bucket"], how="left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_local", "_carry").alias(name))


def with_running_sum(df: DataFrame, key: list[str], order: list[str], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one, split like
    :func:`with_running_max`."""
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.sum(value).over(upto))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = b.groupBy(*key, "_bucket").agg(F.sum(value).alias("_bsum")).select(
        *key, "_bucket", F.sum("_bsum").over(earlier).alias("_carry"))
    joined = b.join(carry, on=[*key, "_bucket"], how="left")
    return joined.select(*df.columns, (F.col("_local") + F.coalesce("_carry", F.lit(0))).alias(name))
