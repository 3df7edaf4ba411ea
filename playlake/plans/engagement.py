"""How listeners move towards a change of subscription and how many keep coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.parsing import digits_int, is_play
from playlake.functions.timeparts import event_date
from playlake.plans import sql_parts as q
from playlake.session import checkpointed
from playlake.sources import tables

FUNNEL_PAGES = ["Upgrade", "Downgrade"]


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages that led to each visit of the Upgrade or Downgrade page, in session order.

    Copies of an event count once, with the lowest page. Pages are joined to the visits that follow them, so
    only sessions with such a visit are gathered, and the work equals the length of the lists returned.
    """
    pages = tables.play_log(spark, tables_dir).groupBy("sessionId", "itemInSession").agg(F.min("page").alias("page"))
    visits = pages.where(F.col("page").isin(*FUNNEL_PAGES)).select(
        "sessionId", F.col("itemInSession").alias("visit"), F.col("page").alias("target_page"))
    led = visits.join(pages, "sessionId").where(F.col("itemInSession") <= F.col("visit"))
    before = F.when(F.col("itemInSession") < F.col("visit"), F.struct("itemInSession", "page"))
    lists = led.groupBy("sessionId", "visit", "target_page").agg(F.array_sort(F.collect_list(before)).alias("_pages"))
    return lists.select(F.col("sessionId").alias("session_id"), F.col("visit").alias("item_in_session"), "target_page",
                        F.col("_pages.page").alias("pages_before"))


SESSION_FUNNEL_SQL = """WITH e AS (SELECT sessionId, itemInSession, min(page) AS page FROM play_log GROUP BY ALL)
SELECT t.sessionId AS session_id, t.itemInSession AS item_in_session, t.page AS target_page,
       coalesce(list(b.page ORDER BY b.itemInSession) FILTER (WHERE b.page IS NOT NULL), []) AS pages_before
FROM e t LEFT JOIN e b ON b.sessionId = t.sessionId AND b.itemInSession < t.itemInSession
WHERE t.page IN ('Upgrade', 'Downgrade') GROUP BY ALL"""


def weekly_listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week's new listeners: how many, and what share of them, play songs in each later week.

    A listener's weeks are gathered as a set, which the calendar bounds, so the log is shuffled once. Weeks
    start on Monday (UTC); a week in which nobody of a cohort played has 0.
    """
    plays = tables.play_log(spark, tables_dir).where(is_play("page")).select(
        digits_int("userId").alias("user_id"), F.trunc(event_date("ts"), "week").alias("week"))
    weeks = plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = checkpointed(weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count(F.lit(1)).alias("active_listeners")))
    last = active.agg(F.max("week")).first()[0]
    cohorts = active.where(F.col("week") == F.col("cohort_week"))
    grid = cohorts.select("cohort_week", F.col("active_listeners").alias("cohort_listeners"), F.explode(
        F.sequence("cohort_week", F.lit(last).cast("date"), F.expr("interval 7 days"))).alias("week"))
    listeners = F.coalesce("active_listeners", F.lit(0))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_listeners",
        listeners.alias("active_listeners"), (listeners / F.col("cohort_listeners")).alias("share"))


WEEKLY_LISTENER_RETENTION_SQL = f"""WITH p AS (
    SELECT DISTINCT user_id, week FROM (
        SELECT {q.USER_ID} AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
        FROM play_log WHERE page = 'NextSong') WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM p GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_listeners FROM c GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_listeners,
             unnest(range(CAST(((SELECT max(week) FROM p) - cohort_week) / 7 AS BIGINT) + 1)) AS weeks_later FROM n),
a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS BIGINT) AS weeks_later, count(*) AS active_listeners
      FROM p JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_listeners,
       coalesce(active_listeners, 0) AS active_listeners, coalesce(active_listeners, 0) / cohort_listeners AS share
FROM g LEFT JOIN a USING (cohort_week, weeks_later)"""
