"""Secrets against a direct search and a full enumeration of segmentations. All credentials are made up for the tests."""

import hashlib
import math
import os
import random
import re

import pyarrow.parquet as pq

from playlake.llm import secret_scan
from playlake.llm.secret_scan import find_secrets, guess_cost, secret_report, word_cost

PLAIN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANKS = {"horse": 900, "battery": 2000, "the": 1, "pass": 50, "summer": 300, "correct": 1200}


def direct(text):
    out = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
           for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(out)]


def segment_costs(value):
    """Every span that one way explains, each found on its own: (start, end, cost)."""
    lower = value.lower()
    for a in range(len(value)):
        yield a, a + 1, secret_scan._tried(value[a])
        for b in range(a + 1, len(value) + 1):
            cost = word_cost(value[a:b], RANKS) if b - a in secret_scan.WORD_CHARS else None
            if cost is not None:
                yield a, b, cost
            for back in range(1, min(a, 4) + 1):
                if all(lower[k] == lower[k - back] for k in range(a, b)):
                    yield a, b, secret_scan._REPEAT + (b - a) * secret_scan._AGAIN
            ways = [secret_scan._DIRECTION.get(lower[k - 1:k + 1]) for k in range(a + 1, b)]
            if ways and all(ways):
                turns = sum(x != y for x, y in zip(ways, ways[1:]))
                yield a, b, secret_scan._WALK + turns * secret_scan._TURN + (len(ways) - turns) * secret_scan._STEP
            for pattern, dated in secret_scan._DATES:
                found = pattern.match(value, a)
                if found and found.end() == b:
                    yield a, b, dated


def cheapest(value):
    spans = list(segment_costs(value))

    def rest(start):
        return 0.0 if start == len(value) else min(cost + rest(b) for a, b, cost in spans if a == start)

    return rest(0)


def test_guess_cost_equals_full_enumeration():
    rng = random.Random(3)
    parts = ["horse", "Pass", "qwe", "asd", "1999", "7", "x", "-", "aa", "$", "31.12.99", "h0rse", "ab"]
    for _ in range(150):
        value = "".join(rng.choices(parts, k=3))[:10]
        assert math.isclose(guess_cost(value, RANKS), cheapest(value)), value
    assert guess_cost("", RANKS) == 0 and guess_cost("x" * 300_000, RANKS) < 20_000
    assert guess_cost("qwertyuiop", RANKS) < 3 < guess_cost("correcthorse", RANKS) < 7 < secret_scan.MIN_COST < guess_cost("vK9#tLq2!zRw", RANKS)


def test_values_in_sentences(spark):
    plain = [(i, f"The password is correct and the login was summer number {i % 9}. A token is a thing.") for i in range(60)]
    rows = plain + [(100, "é The login is vK9#tLq2!zRw, keep it."), (101, "pwd: 'Xu7-pQ_w9!Lk'"), (102, None), (103, ""), (104, "password = hunter22"),
                    (None, "private key => " + "Zq8~" * 50_000), (None, "token: AKIA" + "Q7" * 9)]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id long, text string, secrets string, kind int")
    got = find_secrets(docs)
    assert got.columns == ["doc_id", "text", "kind", "secrets"]
    found = {r.text: r.secrets for r in got.collect()}
    assert not any(found[text] for _, text in plain) and found[None] == [] and found[""] == []
    assert [(s.kind, s.start, s.value) for s in found[rows[60][1]]] == [("guess", 15, "vK9#tLq2!zRw")]
    assert [s.value for s in found[rows[61][1]]] == ["Xu7-pQ_w9!Lk"] and [s.kind for s in found[rows[64][1]]] == ["assign"]
    assert [s.kind for s in found[rows[66][1]]] == ["assign", "access"]
    assert find_secrets(docs.limit(0)).count() == 0


def test_report_equals_direct_search(spark):
    rng = random.Random(6)
    parts = ["password", "Token", "apiKEY", "api_key", '"', "'", ": ", "=", " ", "AKIA", "ABCD1234", "0123abcdef", "ſecret", "x_y", "é", "\n", "😀", "K"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000)]
    for text in texts:
        assert [f"{k}:{a}:{b}" for k, a, b, _ in secret_scan.base_spans(text)] == direct(text)
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(f"{path}/documents.parquet").to_pydict()
    expected = {i: direct(text) for i, text in zip(table["doc_id"], table["text"])}
    got = secret_report(spark, path).collect()
    assert len(got) == len(expected) and any(expected.values())
    for r in got:
        spans = expected[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("guess")] == spans
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
