"""The highest products of factors against a plain comparison of all pairs."""

import numpy as np

from playlake.operators import ranking


def test_best_unknown_items_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranking, "USER_BLOCK", 20)
    monkeypatch.setattr(ranking, "ITEM_BLOCK", 150)
    chance = np.random.default_rng(5)
    # Small whole numbers, so that products are exact and many are equal.
    users, items = chance.integers(0, 4, (50, 4)), chance.integers(0, 9, (500, 4)) * chance.integers(0, 3, (500, 1))
    known = [chance.choice(500, size, replace=False).tolist() for size in chance.integers(0, 480, 50)]
    known[0], known[1] = list(range(497)), []
    found = ranking.best_unknown(
        spark.createDataFrame([(i, u.tolist(), k) for i, (u, k) in enumerate(zip(users.astype(float), known))],
                              "id int, features array<float>, known array<int>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items.astype(float))], "id int, features array<float>"), 7)
    wanted = set()
    for i, products in enumerate((users @ items.T).tolist()):
        best = sorted((-p, item) for item, p in enumerate(products) if item not in known[i])[:7]
        wanted |= {(i, item, float(-p), rank + 1) for rank, (p, item) in enumerate(best)}
    rows = [tuple(r) for r in found.select("id", "item", "score", "rank").collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted
