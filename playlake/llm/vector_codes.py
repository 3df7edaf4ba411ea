"""Compress vectors to four bytes: one entry number for each quarter, from codebooks fitted on all vectors.

The codebooks are fitted by rounds of nearest-entry assignment and averaging, in whole numbers, so that a run
gives the same codes on any cluster. Most vectors keep their entry from round to round, which a bound shows without
comparing them with every entry: when a part is compared with all entries, its distance to the nearest other one is kept,
together with the round. As all codebooks are kept too, a later round knows how far each entry has truly moved
since then. Entries wander to and fro, so this net way is shorter than the sum of the steps and the bound
stays tight. Only where the own entry isn't closer than the bound are all entries compared again.

Each round reads the vectors once and writes them with their new state to the shared folder. Per task, one more row
holds the sums from which the next codebooks follow; only the codebooks themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.operators.spread import spread_join
from playlake.session import scratch_dir
from playlake.sinks.tables import remove_folder
from playlake.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 2**40  # a component beyond this is held there
EXACT = 2**20  # below this, squares and products are exact in floating point
MOST = 2**63 - 1

_STATE = "vector array<long>, codes array<int>, bounds array<double>, rounds array<int>, error long, sums array<long>"


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows (row, vector): the other columns, and the vector's components as whole numbers.

    Null vectors and those with a null or non-finite component go.
    """
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return rows.where(x.isNotNull() & ~bad).select(F.struct(*[c for c in rows.columns if c != vector]).alias("row"), scaled.alias("vector"))


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Part by part the components of all vectors; a vector shorter than ``width`` ends in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(len(sizes), PARTS, width // PARTS).transpose(1, 0, 2)


def _exactly(*numbers: np.ndarray) -> list[np.ndarray]:
    """The numbers in a type in which their squares are exact."""
    small = all(np.abs(n).max(initial=0) < EXACT for n in numbers)
    return [n.astype(np.float64 if small else object) for n in numbers]


def _all_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every vector's part to every entry."""
    a, b = _exactly(part, entries)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def _moved(history: list[np.ndarray]) -> np.ndarray:
    """How far each entry of the last codebooks lies from where it was in each round: round, part, entry."""
    return np.sqrt(np.square((np.array(history) - history[-1]).astype(np.float64)).sum(-1))


def _farthest_other(moved: np.ndarray) -> np.ndarray:
    """For each entry the longest way that any other entry of its part has moved."""
    out = np.repeat(moved.max(-1, keepdims=True), moved.shape[-1], axis=-1)
    top = moved.argmax(-1)[..., None]
    rest = moved.copy()
    np.put_along_axis(rest, top, 0.0, axis=-1)
    np.put_along_axis(out, top, rest.max(-1, keepdims=True), axis=-1)
    return out


def assign(part: np.ndarray, entries: np.ndarray, ways: np.ndarray, code: np.ndarray, bound: np.ndarray,
           stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Find each part's nearest entry, the lowest of equally near ones; updates ``code``, ``bound`` and ``stamp``.

    ``bound`` is the distance to the nearest other entry in round ``stamp`` (-1: not known), ``ways`` how far the
    farthest other entry has moved since each round. Returns the squared distances and how many parts were rescanned.
    """
    a, b = _exactly(part, entries)
    nearest = np.square(a - b[code]).sum(1)
    known = bound - ways[stamp, code]
    open_ = np.flatnonzero((stamp < 0) | ~(np.sqrt(nearest.astype(np.float64)) < known * (1 - 1e-9)))
    if len(open_):
        squares = _all_distances(part[open_], entries)
        found = squares.argmin(1)
        nearest[open_] = squares[np.arange(len(open_)), found]
        code[open_] = found
        squares[np.arange(len(open_)), found] = np.inf
        bound[open_] = np.sqrt(squares.min(1).astype(np.float64))
        stamp[open_] = len(ways) - 1
    return nearest, len(open_)


def _round(history: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    books = history[-1]
    _, entries, size = books.shape
    ways = _farthest_other(_moved(history))

    names = ["row", "vector", "codes", "bounds", "rounds", "error", "sums"]

    def lists(columns: np.ndarray, kind: pa.DataType) -> pa.Array:
        flat = np.ascontiguousarray(columns.T)
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, PARTS, dtype=np.int32), pa.array(flat.ravel(), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, last = np.zeros((PARTS, entries, size + 1), dtype=np.int64), None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = _parts(batch.column("vector"), PARTS * size)
            if "codes" in batch.schema.names:
                codes, bounds, stamps = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(n, PARTS).T.copy()
                                         for c in ("codes", "bounds", "rounds"))
            else:
                codes, bounds, stamps = np.zeros((PARTS, n), np.int32), np.zeros((PARTS, n)), np.full((PARTS, n), -1, np.int32)
            error = 0
            for p in range(PARTS):
                nearest, _ = assign(parts[p], books[p], ways[:, p], codes[p], bounds[p], stamps[p])
                error = error + nearest
                order = np.argsort(codes[p], kind="stable")
                used, starts = np.unique(codes[p][order], return_index=True)
                sums[p, used, :size] += np.add.reduceat(parts[p][order], starts, axis=0)
                sums[p, used, size] += np.diff(np.r_[starts, n])
            out = pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("vector"), lists(codes, pa.int32()), lists(bounds, pa.float64()),
                lists(stamps, pa.int32()), pa.array([min(int(e), MOST) for e in error], pa.int64()), pa.nulls(n, pa.list_(pa.int64()))],
                names=names)
            last = out
            yield out
        if last is not None:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, c.type) for c in last.columns[:-1]),
                                              pa.array([sums.ravel()], pa.list_(pa.int64()))], names=names)

    return run


def _next_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the floor of the mean of its parts; an unused one stays."""
    parts, entries, size = books.shape
    totals = state.where(F.col("sums").isNotNull()).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"))
    sums = np.zeros(parts * entries * (size + 1), dtype=np.int64)
    for place, total in totals.collect():  # as many rows as the codebooks have numbers
        sums[place] = total
    sums = sums.reshape(parts, entries, size + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def compress(rows: DataFrame, order: str, vector: str) -> tuple[DataFrame, np.ndarray]:
    """``rows`` without ``vector`` but with ``code`` and ``error``, and the codebooks (part, entry, component).

    ``code`` has two hex digits a part; ``error`` is the squared distance to the entries, summed over the parts. The
    codebooks start from the vectors lowest in column ``order`` (null last, ties by the vector). Rows with a null vector or a null or
    non-finite component go. Vectors of unequal length count as ending in zeros, as do lengths that four doesn't
    divide. Fewer than ``ENTRIES`` vectors give as many entries; none give an empty result.
    """
    spark, out = rows.sparkSession, scratch_dir(rows.sparkSession, "vector-codes")
    state = whole_vectors(rows, vector)
    width = state.agg(F.max(F.size("vector"))).first()[0]
    size = max(-(-(width or 0) // PARTS), 1)
    first = state.orderBy(F.col(f"row.{order}").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    seeds = _parts(first.column("vector").combine_chunks(), PARTS * size)
    coded = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code")
    if not first.num_rows:
        return state.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), seeds
    history = [seeds]
    schema = StructType([state.schema["row"], *StructType.fromDDL(_STATE).fields])
    schema["row"].nullable = True
    for number in range(ROUNDS + 1):
        state.mapInArrow(_round(history), schema).write.parquet(f"{out}/{number}")
        written = spark.read.parquet(f"{out}/{number}")
        if number:
            remove_folder(spark, f"{out}/{number - 1}")
        if number < ROUNDS:
            history.append(_next_books(written, history[-1]))
        state = written.where(F.col("sums").isNull()).drop("sums", "error")
    return written.where(F.col("sums").isNull()).select("row.*", coded, "error"), history[-1]


def code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = coded.withColumn("_label", F.to_json(F.struct("label")))  # equal for nulls too
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("long")
    labels = coded.groupBy("_label").agg(total.alias("label_error"))
    return spread_join(coded, labels, ["_label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
