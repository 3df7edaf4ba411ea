"""Learned answers with Spark MLlib: churn risk from listening behaviour and song recommendations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int
from playlake.functions.timeparts import event_date
from playlake.operators import ids
from playlake.operators.ranking import best_unknown
from playlake.plans import facts, reports
from playlake.session import checkpointed

CHURN_PAGE = "Cancellation Confirmed"
# Pages whose use per session describes how a listener engages.
ENGAGEMENT_PAGES = ["NextSong", "Like", "Dislike", "Add to Playlist", "Follow Artist", "Ad Break", "Error", "Help",
                    "Settings", "Downgrade", "Upgrade", "Logout", "Home", "Cancel"]
FEATURES = ["sessions", "active_days", "events", "paid_share", "events_per_session", "tenure_days",
            *[f"rate_{i}" for i in range(len(ENGAGEMENT_PAGES))]]


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listener: activity features and ``label`` (1 when a cancellation is in the log).

    Only events before the listener's cancellation count, so the label does not leak into them.
    """
    ev = reports.events(spark, tables_dir, ["level", "page", "registration", "ts", "userId"])
    ev = ev.withColumn("user_id", digits_int("userId")).where(F.col("user_id").isNotNull())
    cancel = ev.where(F.col("page") == F.lit(CHURN_PAGE)).groupBy("user_id").agg(F.min("ts").alias("_cancel_ts"))
    ev = ev.join(cancel, "user_id", "left").where(F.col("_cancel_ts").isNull() | (F.col("ts") < F.col("_cancel_ts")))
    page_counts = [F.count_if(F.col("page") == F.lit(p)).alias(f"_n{i}") for i, p in enumerate(ENGAGEMENT_PAGES)]
    per_user = ev.groupBy("user_id").agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(event_date("ts")).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.avg((F.col("level") == F.lit("paid")).cast("double")).alias("paid_share"),
        ((F.max("ts") - F.min("registration")) / F.lit(86_400_000.0)).alias("tenure_days"),
        *page_counts,
    )
    labelled = per_user.join(cancel.select("user_id", F.lit(1.0).alias("label")), "user_id", "left")
    cols = [F.col("user_id"), F.coalesce("label", F.lit(0.0)).alias("label"),
            F.col("sessions").cast("double"), F.col("active_days").cast("double"), F.col("events").cast("double"),
            F.col("paid_share"), (F.col("events") / F.col("sessions")).alias("events_per_session"),
            F.coalesce("tenure_days", F.lit(0.0)).alias("tenure_days")]
    cols += [(F.col(f"_n{i}") / F.col("sessions")).alias(f"rate_{i}") for i in range(len(ENGAGEMENT_PAGES))]
    return labelled.select(*cols).fillna(0.0)


def churn_model(train: DataFrame):
    """Standardised features into a class-weighted logistic regression (cancellations are rare)."""
    pos = train.agg(F.avg("label")).first()[0] or 0.0
    weight_pos = 0.5 / pos if pos > 0 else 1.0
    weight_neg = 0.5 / (1 - pos) if pos < 1 else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") > 0, F.lit(weight_pos)).otherwise(F.lit(weight_neg)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=0.01, maxIter=100),
    ])
    return pipe.fit(weighted)


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: cancellation probability, predicted label and the label observed in the log."""
    feats = churn_features(spark, tables_dir).cache()
    model = churn_model(feats)
    scored = model.transform(feats)
    return scored.select(
        "user_id", F.col("label").cast("int").alias("churned"),
        F.element_at(_to_array("probability"), 2).alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted"))


def churn_holdout_auc(spark: SparkSession, tables_dir: str, folds: int = 3) -> float:
    """Area under the ROC curve on listeners held out of training (one fold of ``folds``, by id hash)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    feats = churn_features(spark, tables_dir).cache()
    held = F.pmod(F.xxhash64("user_id"), F.lit(folds)) == 0
    model = churn_model(feats.where(~held))
    scored = model.transform(feats.where(held))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    feats.unpersist()
    return auc


def _to_array(c: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(c))


# ---- recommendations ----------------------------------------------------------------------------

RANK = 16
TOP_K = 10


def play_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Implicit feedback: plays per (listener, catalogue song) over the first-match fact, and the songs' item numbers."""
    fact = facts.first_match_fact(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    counts = checkpointed(fact.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    # ALS needs integer item ids: a dense index per song, from a grouped ranking over distinct songs.
    songs = counts.select("song_id").distinct()
    index = ids.dense_ids(songs, ["song_id"], "item", start=-1).withColumn("item", F.col("item").cast("int"))
    return counts.join(index, "song_id"), index


def song_recommendations(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` catalogue songs per listener that the listener has not played, from implicit ALS."""
    counts, index = play_counts(spark, tables_dir)
    counts, index = checkpointed(counts), checkpointed(index)
    if counts.isEmpty():
        return spark.createDataFrame([], "user_id int, rank int, song_id string, score double")
    als = ALS(rank=RANK, implicitPrefs=True, userCol="user_id", itemCol="item", ratingCol="plays", alpha=10.0,
              regParam=0.05, maxIter=10, seed=7, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(counts)
    played = counts.groupBy("user_id").agg(F.collect_list("item").alias("known"))
    listeners = model.userFactors.withColumnRenamed("id", "user_id").join(played, "user_id")
    top = best_unknown(listeners.withColumnRenamed("user_id", "id"), model.itemFactors, k)
    return top.withColumnRenamed("id", "user_id").join(index, "item").select(
        "user_id", "rank", "song_id", F.col("score").cast("double"))
