"""The items with the highest products of factors for every user, over all pairs of users and items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import checkpointed

USER_BLOCK = 4096
ITEM_BLOCK = 32768
FIRST_STEP, LAST_STEP = 64, 2048


def top_products(users: np.ndarray, items: np.ndarray, ids: np.ndarray, known: tuple[np.ndarray, np.ndarray],
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the user, item id, product) of each user's ``k`` highest products, of equal ones those with the lowest ids.

    ``known`` are (user row, item id) pairs to leave out. Items are tried from the longest vector to the shortest. No product exceeds
    the two lengths multiplied, so a user is done once that is below the ``k``-th product found.
    """
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1) * 1.0001  # room for rounding
    order = np.argsort(-lengths, kind="stable")
    items, ids, lengths = items[order], ids[order], lengths[order]
    by_id = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids, known[1], sorter=by_id), len(ids) - 1)
    place = by_id[at]
    own = ids[place] == known[1]
    known_row, known_at = known[0][own], place[own]
    order = np.argsort(known_at, kind="stable")
    known_row, known_at = known_row[order], known_at[order]

    row, item, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=ids.dtype), np.empty(0, dtype=np.float32)
    least = np.full(len(users), -np.inf, dtype=np.float32)
    start, step = 0, FIRST_STEP
    while start < len(items):
        live = np.flatnonzero(reach * lengths[start] >= least)
        if not len(live):
            break
        end = min(start + step, len(items))
        products = users[live] @ items[start:end].T
        place = np.full(len(users), -1)
        place[live] = np.arange(len(live))
        some = slice(*np.searchsorted(known_at, [start, end]))
        rows, columns = place[known_row[some]], known_at[some] - start
        products[rows[rows >= 0], columns[rows >= 0]] = np.nan  # not at least anything
        new, column = np.nonzero(products >= least[live, None])
        row, item = np.r_[row, live[new]], np.r_[item, ids[start + column]]
        score = np.r_[score, products[new, column]]
        order = np.lexsort((item, -score, row))
        row, item, score = row[order], item[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[rank == k - 1]] = score[rank == k - 1]
        row, item, score = row[rank < k], item[rank < k], score[rank < k]
        start, step = end, min(2 * step, LAST_STEP)
    return row, item, score


def _blocks(df: DataFrame, size: int, columns: list[str], name: str) -> DataFrame:
    """Rows dealt by their id into blocks of about ``size``, each one row of a partition of its own."""
    n = max(1, -(-df.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dealt = df.repartitionByRange(n, block).groupBy(block.alias("_block")).agg(F.collect_list(F.struct(*columns)).alias(name))
    return checkpointed(dealt.select(name))


def best_unknown(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(id, item, score, rank): for each user the ``k`` items with the highest product of factors, without those they know.

    ``users`` has id, features and known (a list of item ids), ``items`` has id and features. Every block of users meets
    every block of items in a task, which passes on ``k`` items a user; nothing else is kept of the pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch.column("users"), batch.column("items")):
                user, factors, known = some.values.flatten()
                item, item_factors = others.values.flatten()
                pairs = np.repeat(np.arange(len(user)), known.value_lengths().to_numpy()), known.flatten().to_numpy()
                row, best, score = top_products(factors.flatten().to_numpy().reshape(len(user), -1),
                                                item_factors.flatten().to_numpy().reshape(len(item), -1), item.to_numpy(), pairs, k)
                yield pa.RecordBatch.from_arrays([user.take(pa.array(row)), pa.array(best), pa.array(score)], names=["id", "item", "score"])

    pairs = _blocks(users, USER_BLOCK, ["id", "features", "known"], "users").crossJoin(_blocks(items, ITEM_BLOCK, ["id", "features"], "items"))
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "item")
    return pairs.mapInArrow(run, "id int, item int, score float").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
