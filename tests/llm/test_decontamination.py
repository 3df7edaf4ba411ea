"""Passage search against planted, edited passages. All texts are made up for the tests."""

import random
import tracemalloc

from playlake.llm import decontamination as dc


def edit(rng, text, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + rng.choice("abcxyz ") + text[i:], text[:i] + "q" + text[i + 1:]])
    return text


def distance(passage, text):
    """Fewest edits that place ``passage`` anywhere in ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_planted_passages(spark):
    rng = random.Random(12)
    words = ["thon", "er", "the", "and", "ing", "eauo", "ñci", "sti", "reou", "wh"]
    say = lambda n: " ".join("".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(n))
    items = [(i, say(rng.randint(12, 20))) for i in range(8)]
    docs, expected = [], {}
    for d in range(60):
        text = say(rng.randint(0, 30))
        if d % 3 == 0:
            i, passage = rng.choice(items)
            text += " " + edit(rng, passage, rng.choice([0, 1, 3, len(passage) // 12, len(passage) // 5])) + " " + say(rng.randint(0, 30))
        docs.append((d, text if d % 2 else text.upper().replace("Ñ", "ñ"), 0))
    for d, text, _ in docs:
        data = dc.plain(text)
        for i, passage in items:
            p = dc.plain(passage)
            if any(p[k:k + 8] in data for k in range(len(p) - 7)) and (e := distance(p, data)) <= len(p) // 10:
                expected[d, i] = e
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    got = dc.find_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    best = {}
    for r in got:
        best[r.doc_id, r.item_id] = min(r.edits, best.get((r.doc_id, r.item_id), 99))
        found = docs[r.doc_id][1][r.start:r.end]
        assert distance(dc.plain(items[r.item_id][1]), dc.plain(found)) == r.edits
    assert best == expected and len(expected) > 10


def test_odd_rows(spark):
    passage = "a passage of the benchmark that is long enough to be told apart"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, passage), (3, passage), (None, passage), (4, passage[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, "short"), (4, passage)], "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.item_id, r.start, r.end) for r in dc.find_passages(docs, items).collect()))
    assert got == sorted((d, i, 0, len(passage)) for d in (3, 3, 0) for i in (1, 4))
    assert dc.find_passages(docs, items.limit(0)).count() == 0
    assert dc.find_passages(docs.limit(0), items).count() == 0


def test_short_passages_match_exactly(spark):
    items = spark.createDataFrame([(1, "Zq-17 blue"), (2, "tiny"), (3, "an answer of some thirty bytes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so it was zq-17 BLUE again"), (2, "so it was zq-17 blux again"), (3, "tiny"), (4, "an answer of some thirtx bytes")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in dc.find_passages(docs, items).collect()] == [(1, 1, 10, 20, 0)]


def test_repetitive_text_in_bounded_memory():
    dashes = dc.Passages([(1, "A rule: " + "-" * 120), (2, "-" * 60)])
    tracemalloc.start()
    found = dashes.search(b"x" * 50 + b"-" * 300_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert any(item == 1 for item, *_ in found) and peak < 600e6
