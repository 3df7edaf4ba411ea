"""Approximate answers with bounded memory: distinct listeners, session-length quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int, is_play
from playlake.operators import filters
from playlake.plans import reports
from playlake.sources import tables

# A sketch of 2 ** 14 registers has a relative standard deviation under 1%, so a 5% error is five deviations.
LISTENERS_LOG_REGISTERS = 14
# Rank accuracy of the quantile sketch: 1 / 10000 of the sessions.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.001


def approx_listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners of every reported (song, artist), a HyperLogLog sketch per group.

    The sketch of a song with few listeners is a short list of them; only popular songs take all registers.
    """
    plays = filters.plays_with_song_and_artist(tables.play_log(spark, tables_dir))
    sketch = F.hll_sketch_agg(digits_int("userId"), F.lit(LISTENERS_LOG_REGISTERS))
    return plays.groupBy("song", "artist").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("listeners_estimate"))


APPROX_LISTENERS_EXACT_SQL = """SELECT song, artist,
       CAST(count(DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END)
            AS DOUBLE) AS listeners_estimate
FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist"""


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of plays per session and of session span, from a quantile sketch."""
    ev = reports.events(spark, tables_dir, ["page", "ts"])
    per_session = ev.groupBy("sessionId").agg(
        F.count_if(is_play("page")).alias("plays"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("span_seconds"),
    ).where(F.col("plays") > 0)
    probs = [0.5, 0.9, 0.99]
    q = per_session.agg(
        F.percentile_approx(F.col("plays").cast("double"), probs, QUANTILE_ACCURACY).alias("p"),
        F.percentile_approx("span_seconds", probs, QUANTILE_ACCURACY).alias("s"),
    )
    return q.select(F.explode(F.array(
        F.struct(F.lit("plays_per_session").alias("metric"), F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                 F.col("p")[2].alias("p99")),
        F.struct(F.lit("span_seconds").alias("metric"), F.col("s")[0].alias("p50"), F.col("s")[1].alias("p90"),
                 F.col("s")[2].alias("p99")),
    )).alias("m")).select("m.*")


def approx_top_songs(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Songs with at least ``share`` of all plays, with their play counts, in one scan of the log.

    Counts are combined map-side per (song, artist), so memory per task is bounded by the distinct
    songs it sees; the total P is summed from the same grouped counts (the shuffle is reused), and
    the reported counts are exact, which is within any error allowance.
    """
    plays = filters.plays_with_song_and_artist(tables.play_log(spark, tables_dir))
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_estimate"))
    total = counts.agg(F.sum("plays_estimate").alias("_p")).withColumn("_k", F.lit(0))
    # The total is a single row, so broadcasting it is safe; it is attached by a constant key.
    attached = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return attached.where(F.col("plays_estimate") >= F.col("_p") * F.lit(share)).select(
        "song", "artist", "plays_estimate")


APPROX_TOP_SONGS_SQL = """WITH c AS (SELECT song, artist, count(*) AS plays_estimate FROM play_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist)
SELECT song, artist, plays_estimate FROM c WHERE plays_estimate >= 0.001 * (SELECT sum(plays_estimate) FROM c)"""
