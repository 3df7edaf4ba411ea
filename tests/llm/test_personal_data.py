"""Personal data against a direct search. All addresses, numbers and texts are made up for the tests."""

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlake.llm.personal_data import base_spans, personal_data_report, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def direct(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end(), m[0]))
    return out


def test_patterns_match_direct_search(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "_x@y-1.z", "@", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567",
             "+", "7", " ", "-", "é", "😀", "x", "%", "+1 555 0100 200", "5555555555554444", "\n", "a.b@c@d.e", "1.2.3.4.5"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)] + [None, "", "a" * 2000, "1" * 1000, "1 " * 500, "a.b" * 500 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = rows.select("i", base_spans(rows.text).alias("s")).collect()
    for r in got:
        assert [tuple(s) for s in r.s or []] == direct(texts[r.i]), texts[r.i][:200]


def test_very_long_runs(spark):
    texts = ["a" * 1_000_000, "1" * 300_000, "1 " * 200_000, "a.b" * 200_000 + "@", "+1" * 200_000, "x@y.z " * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    assert {r.i: r.n for r in rows.selectExpr("i", "text").select("i", F.size(base_spans(rows.text)).alias("n")).collect()} == {
        0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 2000}


def test_documents_match_direct_search(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = dict(zip(*(pq.read_table(path).column(c).to_pylist() for c in ("doc_id", "text"))))
    for r in sanitise(spark.read.parquet(path)).collect():
        assert [tuple(s) for s in r.spans if s.kind in PLAIN] == direct(rows[r.doc_id])


def test_report(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(f"{path}/documents.parquet")
    rows = dict(zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()))
    got = personal_data_report(spark, path).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = direct(rows[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]


def test_disclosing_words(spark):
    rng = random.Random(9)
    filler = ["river", "stone", "cloud", "green", "table", "window", "paper", "garden"]
    say = lambda n: " ".join(rng.choices(filler, k=n))
    rows = [(i, f"{say(20)} skipper zorblax writes from zed@mail.test {say(3)} {say(20)}") for i in range(6)]
    rows += [(i, f"{say(20)} writes {say(9)}") for i in range(10, 200)]
    rows += [(300, None), (301, ""), (302, "zorblax alone"), (None, "from once@mail.test only"), (None, "from once@mail.test only")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, h1 int")
    got = {r.doc_id: r for r in sanitise(docs.drop("spans")).collect()}
    for i in range(6):
        assert {s.value for s in got[i].spans} >= {"zed@mail.test", "zorblax", "skipper"}
        assert not {s.value for s in got[i].spans} & {"writes", *filler}
        assert "zorblax" not in got[i].clean_text and "[EMAIL]" in got[i].clean_text and "writes" in got[i].clean_text
    assert got[302].clean_text == "zorblax alone" and got[300].clean_text is None and got[301].spans == []
    assert got[None].clean_text == "from [EMAIL] only"
    assert sanitise(docs).count() == len(rows)
    assert sanitise(docs.limit(0)).count() == 0


def test_a_value_in_one_text_is_judged(spark):
    rows = [(i, f"the usual words of number {i % 7}") for i in range(400)] + [(400, "the usual words of Zorblax one@mail.test")]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in got[400].spans] == ["one@mail.test", "zorblax"]
    assert got[400].clean_text == "the usual words of [GENERAL] [EMAIL]" and not got[0].spans


def test_words_far_from_the_value_are_judged(spark):
    far = "the usual words " * 400
    rows = [(i, f"the usual words of number {i % 7}") for i in range(400)] + [(400, f"Zorblax {far}é one@mail.test two@mail.test {far}Quibnar")]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in got[400].spans] == ["one@mail.test", "two@mail.test", "zorblax", "quibnar"]
    assert all(rows[400][1][s.start:s.end].lower() == s.value for s in got[400].spans)
    assert got[400].clean_text == f"[GENERAL] {far}é [EMAIL] [EMAIL] {far}[GENERAL]" and not got[0].spans


def test_names_of_two_characters_are_judged(spark):
    """The names and addresses are made up for the test."""
    rows = [(i, f"the usual words of number {i % 7}") for i in range(400)]
    rows += [(400, "the usual words of 李明 one@mail.test"), (401, "the usual words of 민준 two@mail.test")]
    got = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in got[400].spans] == ["one@mail.test", "李明"] and [s.value for s in got[401].spans] == ["two@mail.test", "민준"]
    assert got[400].clean_text == "the usual words of [GENERAL] [EMAIL]" and not got[0].spans
