"""Vector codes against a plain version that compares every part with every entry in every round."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from playlake.llm.vector_codes import assign, code_report, compress


def plain(rows):
    """id -> (code, error), and the codebooks, in Python's whole numbers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    size = len(kept[0][1]) // 4
    parts = {i: [v[p * size:(p + 1) * size] for p in range(4)] for i, v in kept}
    books = [[parts[i][p] for i, _ in kept[:256]] for p in range(4)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), j) for j, entry in enumerate(books[p]))

    for _ in range(4):
        groups = defaultdict(list)
        for v in parts.values():
            for p in range(4):
                groups[p, nearest(p, v[p])[1]].append(v[p])
        for (p, j), members in groups.items():
            books[p][j] = [sum(c) // len(members) for c in zip(*members)]
    out = {}
    for i, v in parts.items():
        found = [nearest(p, v[p]) for p in range(4)]
        out[i] = "".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found)
    return out, books


def test_report_equals_plain_version(spark):
    for scale in ("odd",):
        path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        table = pq.read_table(f"{path}/embeddings.parquet").to_pydict()
        expected, books = plain(zip(table["vec_id"], table["embedding"]))
        labels = defaultdict(int)
        for i, label in zip(table["vec_id"], table["label"]):
            labels[label] += expected.get(i, ("", 0))[1]
        digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
        label_of = dict(zip(table["vec_id"], table["label"]))
        got = {r.vec_id: tuple(r)[1:] for r in code_report(spark, path).collect()}
        assert got == {i: (*found, labels[label_of[i]], digest) for i, found in expected.items()}


def test_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 7, 0.1) for _ in range(8)], "a") for i in range(600)]
    rows += [(i, rows[0][1], "b") for i in range(600, 900)]  # one vector that a third of the rows repeat
    rows += [(1000, [1e30] * 8, "a"), (1001, [5000.0] * 8, "a"), (1002, None, "a"), (1003, [1.0, None] * 4, None), (1004, [math.nan] * 8, None),
             (1005, [math.inf] * 8, None), (1006, [0.5] * 5, None), (1007, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    coded, books = compress(table.withColumnRenamed("code", "row"), "vec_id", "embedding")
    got = {r.vec_id: r for r in coded.collect()}
    whole = [(i, [min(x, 2**30) for x in v] + [0.0] * (8 - len(v))) for i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected, plain_books = plain(whole)
    assert {i: (r.code, r.error) for i, r in got.items()} == expected and books.tolist() == plain_books
    assert got[700].row == "b" and coded.columns == ["vec_id", "row", "code", "error"]
    empty, _ = compress(table.limit(0), "vec_id", "embedding")
    assert empty.count() == 0
    few, _ = compress(table.where("vec_id < 3"), "vec_id", "embedding")
    assert sorted((r[0], r[2], r[3]) for r in few.collect()) == [(i, f"{i:02x}" * 4, 0) for i in range(3)]


def test_bounds_spare_most_comparisons():
    """Entries that move to and fro: the bound of the first round still decides nearly all rows."""
    rng = np.random.default_rng(5)
    entries = rng.integers(-900, 900, (64, 8))
    part = entries[rng.integers(0, 64, 5000)] + rng.integers(-20, 20, (5000, 8))
    code, bound, stamp = np.zeros(5000, np.int32), np.zeros(5000), np.full(5000, -1, np.int32)
    _, scanned = assign(part, entries, np.zeros((1, 64)), code, bound, stamp)
    assert scanned == 5000
    before = code.copy()
    _, scanned = assign(part, entries + 1, np.full((2, 64), [[math.sqrt(8)], [0.0]]), code, bound, stamp)
    assert scanned < 50 and (code == before).all()
