"""Jobs without a single SQL statement: checked against brute force, round trips, re-runs and restarts.

Names, ids, titles and events written by these tests are made up for the tests.
"""

import datetime as dt
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlake import specs
from playlake.plans import dimensions, graph, learning, query_tables, sketches
from playlake.sinks.files import read_quoted_csv, write_quoted_csv
from tests.oracle import duck


def test_approx_listeners_within_five_percent(spark, sf01):
    got = {(r["song"], r["artist"]): r["listeners_estimate"]
           for r in sketches.approx_listeners_per_song(spark, sf01).collect()}
    exact = duck(sf01).sql(sketches.APPROX_LISTENERS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for song, artist, n in exact:
        assert abs(got[(song, artist)] - n) <= max(1.0, 0.05 * n)


def test_quantiles_rank_within_one_percent(spark, sf01):
    rows = {r["metric"]: r for r in sketches.approx_session_length_quantiles(spark, sf01).collect()}
    per = duck(sf01).sql("""
        WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log)
        SELECT count(*) FILTER (WHERE page = 'NextSong') AS plays, (max(ts) - min(ts)) / 1000.0 AS span
        FROM e GROUP BY sessionId HAVING count(*) FILTER (WHERE page = 'NextSong') > 0""").fetchall()
    for metric, idx in (("plays_per_session", 0), ("span_seconds", 1)):
        values = np.sort(np.array([p[idx] for p in per], dtype=float))
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = rows[metric][col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_artist_rank_matches_dense_power_iteration(spark, sf001):
    nodes, edges = graph.artist_transitions(spark, sf001)
    names = sorted(r[0] for r in nodes.collect())
    pos = {a: i for i, a in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for r in edges.collect():
        m[pos[r["src"]], pos[r["dst"]]] += r["w"]
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (s[nz] / out[nz]) @ m[nz]
        new = 0.15 / n + 0.85 * (flow + s[~nz].sum() / n)
        done = np.abs(new - s).sum() < 1e-13
        s = new
        if done:
            break
    got = {r["artist"]: r["score"] for r in graph.rank_nodes(nodes, edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in pos.items():
        assert abs(got[a] - s[i]) < 1e-9


def test_recommendations_are_unplayed_catalogue_songs(spark, sf001):
    recs = learning.song_recommendations(spark, sf001, k=5)
    counts, _ = learning.play_counts(spark, sf001)
    played = counts.select("user_id", "song_id")
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    assert recs.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 5
    songs = dimensions.songs_insert_ignore(spark, sf001).select("song_id")
    assert recs.join(songs, "song_id", "left_anti").count() == 0


def test_churn_scores_every_listener(spark, sf01):
    out = learning.churn_prediction(spark, sf01)
    feats = learning.churn_features(spark, sf01)
    assert out.count() == feats.count()
    bad = out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0
    cancelled = duck(sf01).sql("""SELECT count(DISTINCT userId) FROM play_log WHERE page = 'Cancellation Confirmed'
                                  AND regexp_full_match(userId, '[0-9]+')""").fetchall()[0][0]
    assert out.where("churned = 1").count() == cancelled


def _write_table(path, rows, schema):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = [f.name for f in schema.fields]
    arrays = {n: [r[i] for r in rows] for i, n in enumerate(names)}
    pa_types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}
    table = pa.table({n: pa.array(arrays[n], type=pa_types[f.dataType.simpleString()])
                      for n, f in zip(names, schema.fields)})
    pq.write_table(table, path)


def _event(session, item, ts, song="S", artist="A", length=200.5, page="NextSong", user="7", src="f1", level="free"):
    return (src, artist, "Logged In", "Ann", "F", item, "Lee", length, level, "Town, ST", "PUT", page, 1.0, session,
            song, 200, ts, '"agent"', user)


def test_quoted_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up values: comma, doubled quote, newline, outer spaces, non-ASCII, empty and NULL.
    rows = [("a,b", 'say "hi"', "line1\nline2"), ("  pad  ", "é€😀", ""), (None, "", " ")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    path = os.path.join(scratch, "csv")
    write_quoted_csv(df, path)
    back = read_quoted_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert '"a,b","say ""hi""","line1\nline2"' in text


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_staged_songs_match_byte_cut_brute_force(spark, scratch):
    import math

    from playlake.plans import staging as staging_jobs

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = staging_jobs.stage_songs_truncated(spark, tables_dir, os.path.join(scratch, "staged")).collect()
    src = spark.read.parquet(os.path.join(tables_dir, "song_records.parquet")).collect()

    def cut(v):
        return None if v is None else v.encode("utf-8")[:256].decode("utf-8", "ignore")

    def whole(v):
        return None if v is None else math.trunc(v)

    def expect(r):
        return (r["num_songs"], cut(r["artist_id"]), whole(r["artist_latitude"]), whole(r["artist_longitude"]),
                cut(r["artist_location"]), cut(r["artist_name"]), cut(r["song_id"]), cut(r["title"]),
                whole(r["duration"]), r["year"], cut(r["src_file"]))

    def norm(r):
        return tuple(int(x) if hasattr(x, "as_tuple") else x for x in r)

    assert sorted(map(norm, got), key=str) == sorted(map(expect, src), key=str)


def test_churn_model_beats_chance_on_held_out_listeners(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert learning.churn_holdout_auc(spark, tables_dir) > 0.5


def test_validation_quarantine_counts_copies(spark, scratch):
    from playlake.plans import quality as quality_jobs

    # Made-up log: one play repeated three times in a file, one logged-in row without a listener id.
    tables_dir = os.path.join(scratch, "in")
    rows = [_event(1, 0, 10)] * 3 + [_event(1, 1, 20, user="")]
    _write_table(os.path.join(tables_dir, "play_log.parquet"), rows, specs.PLAY_LOG_SCHEMA)
    out = os.path.join(scratch, "validation")
    report = {r["rule"]: r["failing_rows"] for r in quality_jobs.play_log_validation(spark, tables_dir, out).collect()}
    assert report == {"user_id_unparsable": 1, "play_missing_song": 0, "page_near_play": 0, "repeat_in_file": 2}
    q = {(r["rule"], r["copies"]) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert q == {("repeat_in_file", 2), ("user_id_unparsable", 1)}
    assert spark.read.parquet(os.path.join(out, "clean")).count() == 1
