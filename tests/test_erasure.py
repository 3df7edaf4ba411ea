"""Erasure against a plain pass over all rows, and stopped after each table. Changed and added rows are made up for the tests."""

import json
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlake.plans import erasure
from playlake.sinks import releases
from tests.test_shuffles import _moved


def ids_and_session(table, row):
    if table == "known_users":
        return {row["user_id"]}, None
    if table != "log_lines":
        text = row["userId"]
        return ({int(text)} if text and re.fullmatch("[0-9]+", text, re.A) else set()), row["sessionId"]
    try:
        line = json.loads(row["value"])
    except ValueError:
        return set(), None
    if not isinstance(line, dict):
        return set(), None
    values = [v for k, v in line.items() if k.lower() == "userid"]
    ids = {int(v) for v in values if type(v) is int or isinstance(v, str) and re.fullmatch("[0-9]+", v, re.A)}
    return ids, line.get("sessionId")


def plain(tables):
    erased = {i for r in tables["play_log"] if r["page"] == "Cancellation Confirmed" for i in ids_and_session("play_log", r)[0]}
    kept = {}
    for name, rows in tables.items():
        found = [(r, *ids_and_session(name, r)) for r in rows]
        sessions = {s for _, ids, s in found if ids & erased} - {None}
        kept[name] = [r for r, ids, s in found if not ids & erased and (ids or s not in sessions)]
    return kept


def load(path):
    return {t: pq.read_table(f"{path}/{t}.parquet").to_pylist() for t in erasure.TABLES}


def as_rows(rows):
    return Counter(repr(sorted((k, str(v)) for k, v in r.items())) for r in rows)


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, tmp_path):
    """The tables with a few more listeners gone, and log lines that spell the id in several ways."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = load(path)
    for r in rows["play_log"][::2000]:
        r["page"] = "Cancellation Confirmed"
    gone = next(i for r in rows["play_log"] if r["page"] == "Cancellation Confirmed" for i in ids_and_session("play_log", r)[0])
    lines = [{"userid": str(gone)}, {"userId": "0", "USERID": gone, "sessionId": 900001}, {"userId": "", "sessionId": 900001},
             {"userId": None, "sessionId": None}, {"userId": f"00{gone}", "sessionId": None}, {"userId": f"{gone} "}, {"userId": -gone}]
    texts = [json.dumps(line) for line in lines] + [f'{{"userId": "{gone}"', f'[{{"userId": "{gone}"}}]', f'{{"userId": {gone}}} and more']
    rows["log_lines"] += [{"src_file": "made/up.json", "line_no": i, "value": text} for i, text in enumerate(texts)]
    for t, table in rows.items():
        pq.write_table(pa.Table.from_pylist(table, pq.read_schema(f"{path}/{t}.parquet")), f"{tmp_path}/{t}.parquet")
    return str(tmp_path)


def test_erasure_equals_a_plain_pass(spark, source):
    rows = load(source)
    expected = plain(rows)
    report = erasure.listener_erasure(spark, source, f"{source}/out").collect()
    assert {tuple(r) for r in report} == {(t, len(rows[t]) - len(kept), len(kept)) for t, kept in expected.items()}
    assert all(r.removed_rows > 0 for r in report)
    for t, kept in expected.items():
        got = releases.read_released(spark, f"{source}/out", t)
        assert got.columns == list(rows[t][0]) and as_rows(r.asDict() for r in got.collect()) == as_rows(kept)


@pytest.mark.parametrize("source", ["odd"], indirect=True)
def test_stops_between_tables_change_nothing_until_all_are_written(spark, source, monkeypatch):
    rows, out, write = load(source), f"{source}/out", releases.add_table
    expected = plain(rows)

    def stop_after_one(*args):
        if written:
            raise InterruptedError
        written.append(write(*args))
        return written[0]

    monkeypatch.setattr(releases, "add_table", stop_after_one)
    for table in range(5):
        written = []
        if table < 4:
            with pytest.raises(InterruptedError):
                erasure.listener_erasure(spark, source, out)
            assert all(releases.read_released(spark, out, t) is None for t in erasure.TABLES)
        if table == 0:  # the log forgets who left before the run is taken up again
            calmer = [{**r, "page": "Home"} if r["page"] == "Cancellation Confirmed" else r for r in rows["play_log"]]
            pq.write_table(pa.Table.from_pylist(calmer, pq.read_schema(f"{source}/play_log.parquet")), f"{source}/play_log.parquet")
    erasure.listener_erasure(spark, source, out)
    assert {t: releases.read_released(spark, out, t).count() for t in erasure.TABLES} == {t: len(kept) for t, kept in expected.items()}


@pytest.mark.parametrize(("limit", "moves"), [("10m", 0), ("-1", 1)])
def test_rows_move_once_at_most(spark, scratch, limit, moves):
    ids = [["7"], ["7", "8"], ["8"], [], [], [], None, ["8", None]]
    sessions = ["1", "2", "1", "1", "2", "3", None, None]
    rows = spark.createDataFrame([(i, s, n) for n, (i, s) in enumerate(zip(ids, sessions, strict=True))], "_ids array<string>, _session string, n int")
    spark.createDataFrame([("7",), ("9",)], "user_id string").write.parquet(f"{scratch}/erased")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        kept = erasure.without_listeners(rows, spark.read.parquet(f"{scratch}/erased"))
        assert sum(" n#" in f" {columns}" for columns, _ in _moved(kept)) == moves
        assert sorted(r.n for r in kept.collect()) == [2, 5, 6, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
