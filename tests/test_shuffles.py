"""What jobs move between tasks, read from their plans. Names and titles are made up for the tests."""

import re

from pyspark.sql import functions as F

from playlake import specs
from playlake.operators import joins
from playlake.operators.dedup import distinct_rows, with_copies
from playlake.operators.spread import RUN_ROWS, copy_number
from playlake.plans import facts, quality, sketches, staging
from playlake.sources import tables


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _moved(df) -> list[tuple[str, str]]:
    """(columns, way of dealing) of each shuffle."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", _plan(df))


def test_event_copies_meet_by_session(spark, sf001):
    log = tables.play_log(spark, sf001)
    for df in (with_copies(log), distinct_rows(log)):
        [(_, dealt)] = _moved(df)
        assert dealt.startswith("hashpartitioning(sessionId")


def test_redelivery_report_moves_rows_once(spark, sf001):
    rows, per_file = sorted(_moved(quality.redelivery_report(spark, sf001)), key=lambda m: -len(m[0]))
    assert "userAgent" in rows[0] and "sessionId" not in per_file[0]


def test_listener_sketches_are_no_fixed_registers(spark, sf001):
    plan = _plan(sketches.approx_listeners_per_song(spark, sf001))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_neighbouring_rows_meet_the_same_copy(spark):
    rows = spark.range(0, 4 * RUN_ROWS, 1, 1).select("id", copy_number(32).alias("copy")).collect()
    assert [len({r["copy"] for r in rows[i:i + RUN_ROWS]}) for i in range(0, len(rows), RUN_ROWS)] == [1] * 4
    assert len({r["copy"] for r in rows}) == 4


def test_title_fact_shapes_plays_before_the_join(spark, sf001):
    plan = facts.songplays_title_only(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("date_format")


def test_three_key_join_moves_no_texts(spark):
    plays = spark.createDataFrame([("a,1", "b", 3.9, 1), ("a", "1,b", 3.0, 2), ("a", None, 3.0, 3)], "song string, artist string, length double, id int")
    songs = spark.createDataFrame([("a,1", "b", 3.2, "S1", "A1"), ("a,1", "b", 4.0, "S2", "A1"), ("a", None, 3.0, "S3", "A2")],
                                  "title string, artist_name string, duration double, song_id string, artist_id string")
    joined = joins.join_three_key_whole_seconds(plays, songs.hint("merge")).select("id", "song_id", "artist_id")
    sent = [columns for columns, _ in _moved(joined)]
    assert len(sent) == 2 and not any(re.search(r"\b(song|artist|title|artist_name)#", columns) for columns in sent)
    assert sorted(tuple(r) for r in joined.collect()) == [(1, "S1", "A1"), (2, None, None), (3, None, None)]


def test_conformed_events_gather_only_their_own_columns(spark, scratch):
    csv = [("a", 1, "1", "0", "7", "Old"), ("a", 2, "1", "0", "", None), ("a", 2, "1", "0", "", None), ("b", 1, None, "0", "7", "No key")]
    spark.createDataFrame(csv, "src_file string, row_no int, sessionId string, itemInSession string, userId string, song string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in specs.CSV_EVENT_FIELDS if c not in ("sessionId", "itemInSession", "userId", "song")]
    ).write.parquet(f"{scratch}/event_csv_rows.parquet")
    lines = [("b", 1, '{"sessionId":1,"itemInSession":0,"song":"Later"}'), ("a", 2, '{"sessionId":1,"itemInSession":0,"userId":"07"}'),
             ("a", 2, '{"sessionId":1,"itemInSession":0,"userId":"07"}'), ("a", 1, '{"sessionId":null,"itemInSession":0}'), ("a", 3, "cut {")]
    spark.createDataFrame(lines, "src_file string, line_no int, value string").write.parquet(f"{scratch}/log_lines.parquet")
    spark.createDataFrame([], specs.PLAY_LOG_SCHEMA).write.parquet(f"{scratch}/play_log.parquet")
    events = staging.conformed_events(spark, scratch)
    plan = _plan(events)
    assert "song" in plan and not re.search("userAgent|firstName|location", plan)
    assert sorted((r.source, r.session_id, r.item_in_session, r.user_id, r.song) for r in events.collect()) == [
        ("event_csv_rows", 1, 0, None, None), ("log_lines", 1, 0, 7, None)]
