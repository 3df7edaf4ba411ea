"""Operators on small hand-built rows, odd values included.

Names, ids, titles and events written by these tests are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlake.functions.keys import play_id_md5
from playlake.functions.parsing import decimal_double, digits_int, signed_int, trimmed_signed_int, truncate_toward_zero
from playlake.functions.text import truncate_utf8_bytes
from playlake.functions.timeparts import WEEKDAY_MONDAY_0, WEEKDAY_MONDAY_1, WEEKDAY_SUNDAY_0, calendar_parts
from playlake.functions.timeparts import start_text, ts_second, ts_timestamp
from playlake.operators import merge
from playlake.operators.sequence import with_next, with_previous, with_running_max


def test_listener_id_parsing(spark):
    df = spark.createDataFrame([("7",), ("",), (" 7",), ("+7",), ("7\n",), ("99999999999",), (None,), ("x1",)], "u string")
    got = [r[0] for r in df.select(digits_int("u")).collect()]
    assert got == [7, None, None, None, None, None, None, None]


def test_signed_and_trimmed_ints(spark):
    df = spark.createDataFrame([("-3",), (" 4 ",), ("+5",), ("1.0",), ("",)], "v string")
    rows = df.select(signed_int("v"), trimmed_signed_int("v")).collect()
    assert [tuple(r) for r in rows] == [(-3, -3), (None, 4), (5, 5), (None, None), (None, None)]


def test_decimal_numbers(spark):
    df = spark.createDataFrame([("1.733012345678E12",), ("218,93179",), ("218.93179",), (".5",), ("NaN",)], "v string")
    got = [r[0] for r in df.select(decimal_double("v")).collect()]
    assert got == [1733012345678.0, None, 218.93179, 0.5, None]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-23.9,), (218.93,), (None,), (0.4,)], "v double")
    got = [r[0] for r in df.select(truncate_toward_zero("v", "long")).collect()]
    assert got == [-23, 218, None, 0]


def test_utf8_byte_cut_on_character_boundary(spark):
    df = spark.createDataFrame([("aé€",), ("abc",), (None,), ("€€",)], "s string")
    four = [r[0] for r in df.select(truncate_utf8_bytes("s", 4)).collect()]
    five = [r[0] for r in df.select(truncate_utf8_bytes("s", 5)).collect()]
    assert four == ["aé", "abc", None, "€"]
    assert five == ["aé", "abc", None, "€"]


def test_time_forms_and_weekdays(spark):
    # 2018-11-25 is a Sunday; 13:05 must print as hour 13.
    ts = int(dt.datetime(2018, 11, 25, 13, 5, 7, 123000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ts,)], "ts long").withColumn("t", ts_timestamp("ts"))
    row = df.select(start_text("ts").alias("s"), ts_second("ts").alias("sec"),
                    *[calendar_parts("t", b)[-1].alias(b) for b in (WEEKDAY_MONDAY_0, WEEKDAY_MONDAY_1,
                                                                     WEEKDAY_SUNDAY_0)]).first()
    assert row["s"] == "2018-11-25 13:05:07"
    assert row["sec"].microsecond == 0
    assert (row[WEEKDAY_MONDAY_0], row[WEEKDAY_MONDAY_1], row[WEEKDAY_SUNDAY_0]) == (6, 7, 0)


def test_iso_week_of_year_end(spark):
    ts = int(dt.datetime(2018, 12, 31, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ts,)], "ts long").withColumn("t", ts_timestamp("ts"))
    row = df.select(*calendar_parts("t")).first()
    assert (row["week"], row["year"]) == (1, 2018)


def test_play_id_md5_known_value(spark):
    df = spark.createDataFrame([(818, 1542845032796)], "s int, ts long")
    assert df.select(play_id_md5("s", ts_second("ts"))).first()[0] == "eda6adf27e9106b924b2f77f694eff13"
    nul = spark.createDataFrame([(None, 1542845032796)], "s int, ts long")
    assert nul.select(play_id_md5("s", ts_second("ts"))).first()[0] is None


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("k", "b", 1), ("k", "a", 2), ("j", "z", None)], "k string, f string, v int")
    first = {r["k"]: r["v"] for r in merge.first_per_key(df, ["k"], ["f"]).collect()}
    last = {r["k"]: r["v"] for r in merge.last_per_key(df, ["k"], ["f"]).collect()}
    assert first == {"k": 2, "j": None}
    assert last == {"k": 1, "j": None}


def test_insert_ignore_keeps_existing_and_first_new(spark):
    old = spark.createDataFrame([("a", None)], "id string, lat double")
    new = spark.createDataFrame([("a", 1.0, "f1"), ("b", 2.0, "f2"), ("b", 3.0, "f1")],
                                "id string, lat double, src string")
    got = {r["id"]: r["lat"] for r in merge.insert_ignore(old.withColumn("src", F.lit("f0")), new, ["id"],
                                                         ["src"]).collect()}
    assert got == {"a": None, "b": 3.0}


def test_users_level_merge(spark):
    known = spark.createDataFrame([(1, "Ann", "Old", "F", "free")], "user_id long, first_name string, "
                                  "last_name string, gender string, level string")
    plays = spark.createDataFrame([
        (1, "Ann", "New", "F", "paid", 10, 1, 0),
        (1, "Ann", "New", "F", "free", 20, 1, 1),
        (2, "Bo", "A", "M", "paid", 5, 2, 0),
        (2, "Bo", "B", "M", "free", 1, 2, 1),
    ], "user_id int, first_name string, last_name string, gender string, level string, ts long, "
       "sessionId int, itemInSession int")
    got = {r["user_id"]: tuple(r) for r in merge.users_level_merge(known, plays, ["ts", "sessionId",
                                                                              "itemInSession"]).collect()}
    assert got[1] == (1, "Ann", "Old", "F", "free")
    assert got[2] == (2, "Bo", "B", "M", "paid")


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_with_previous_matches_plain_lag(spark, block):
    rows = [(k, t, f"v{k}{t}") for k in range(3) for t in range(0, 40, 3)] + [(9, 5, "only")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = with_previous(df, ["k"], ["t"], F.floor(F.col("t") / block), ["v"]).collect()
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    nxt = with_next(df, ["k"], ["t"], F.floor(F.col("t") / block), ["v"]).collect()
    want_n = df.withColumn("next_v", F.lead("v").over(Window.partitionBy("k").orderBy("t"))).collect()
    assert sorted(map(tuple, nxt)) == sorted(map(tuple, want_n))


def test_running_max_matches_plain_window(spark):
    rows = [(k, t, (t * 7) % 11 if t % 4 else None) for k in range(2) for t in range(30)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = with_running_max(df, ["k"], ["t"], F.floor(F.col("t") / 4), "v", "m").collect()
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("m", F.max("v").over(w)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_time_parts_ignore_session_time_zone(spark):
    ts = int(dt.datetime(2024, 12, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(5, ts)], "s int, ts long").withColumn("t", ts_timestamp("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(start_text("ts").alias("s"), *calendar_parts("t", WEEKDAY_SUNDAY_0),
                        play_id_md5("s", ts_second("ts")).alias("id")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["s"] == "2024-12-31 23:30:00"
    assert (row["hour"], row["day"], row["month"], row["year"], row["weekday"]) == (23, 31, 12, 2024, 2)
    utc = df.select(play_id_md5("s", ts_second("ts"))).first()[0]
    assert row["id"] == utc


def _random_rows(seed, n=300):
    import random

    rng = random.Random(seed)
    return [(rng.randrange(20), rng.randrange(1000), rng.choice(["a", "b", None]), i) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merges_do_not_depend_on_partitioning(spark, seed):
    df = spark.createDataFrame(_random_rows(seed), "k int, o int, v string, i int")
    for fn in (merge.first_per_key, merge.last_per_key):
        one = sorted(map(tuple, fn(df.repartition(1), ["k"], ["o", "i"]).collect()), key=str)
        many = sorted(map(tuple, fn(df.repartition(7, "v"), ["k"], ["o", "i"]).collect()), key=str)
        assert one == many


@pytest.mark.parametrize("seed", [4, 5])
def test_two_upsert_batches_equal_one(spark, seed):
    rows = _random_rows(seed)
    first = spark.createDataFrame([r for r in rows if r[3] < 150], "k int, o int, v string, i int")
    second = spark.createDataFrame([r for r in rows if r[3] >= 150], "k int, o int, v string, i int")
    both = first.unionByName(second)
    stepwise = merge.upsert_last(merge.upsert_last(None, first, ["k"], ["i"]), second, ["k"], ["i"])
    at_once = merge.upsert_last(None, both, ["k"], ["i"])
    assert sorted(map(tuple, stepwise.collect()), key=str) == sorted(map(tuple, at_once.collect()), key=str)
    ignore_steps = merge.insert_ignore(merge.insert_ignore(None, first, ["k"], ["i"]), second, ["k"], ["i"])
    ignore_once = merge.insert_ignore(None, both, ["k"], ["i"])
    assert sorted(map(tuple, ignore_steps.collect()), key=str) == sorted(map(tuple, ignore_once.collect()), key=str)
