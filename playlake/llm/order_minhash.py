"""Order MinHash fingerprints: text signatures whose likeness follows edit distance.

Every k-mer of a text is numbered by how often it occurred before. For each of ``SKETCHES`` random orders
the lowest ``PICKED`` numbered k-mers are chosen and hashed together in the order in which they stand in the
text, so that moved or repeated passages change the signature, which plain MinHash would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.texts import documents, slices

K = 8
SKETCHES = 32
PICKED = 2
EXPECTED = 14
BLOCK = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_ORDERS = (_FACTORS >> np.uint64(20)).astype(np.uint32) | np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def kmers(text: str, k: int = K) -> np.ndarray:
    """Hash of each run of ``k`` code points (``k`` a power of two); a shorter text is one run."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if 0 < len(points) < k:
        points = np.r_[points, np.full(k - len(points), 0x110000, dtype=np.uint64)]
    size, hashes = 1, _mixed(points + np.uint64(1))
    while size < k:
        hashes = hashes[:-size] * _FACTORS[size] + hashes[size:]
        size *= 2
    return _mixed(hashes) if len(points) else hashes[:0]


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Hash of each k-mer together with the number of equal ones before it."""
    # Hashes and positions sort together as one number, which is far faster than sorting positions by hash.
    bits = np.uint64(len(hashes).bit_length())
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = packed >> bits
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    if fresh.all():
        return hashes
    at = np.arange(len(order))
    number = np.empty(len(order), dtype=np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return hashes ^ _mixed(number * _ODD)  # a first occurrence keeps its hash


def signature(text: str | None) -> np.ndarray:
    """``SKETCHES`` 16-bit values; all zero for an empty text."""
    hashes = kmers(text or "")
    n = len(hashes)
    if not n:
        return np.zeros(SKETCHES, dtype=">u2")
    keys = (numbered(hashes) >> np.uint64(32)).astype(np.uint32)
    picked = min(PICKED, n)
    first = np.empty((SKETCHES, picked), dtype=np.int64)
    limit = np.uint32(min(2**32 - 1, EXPECTED * 2**32 // n))
    step = max(1, BLOCK // n)
    for low in range(0, SKETCHES, step):
        ranks = keys * _ORDERS[low:low + step, None]
        # The lowest few lie below a limit that a handful of ranks pass; only those are sorted.
        row, column = np.divmod(np.flatnonzero(ranks <= limit), n)
        order = np.lexsort((ranks[row, column], row))
        starts = np.searchsorted(row, np.arange(len(ranks) + 1))
        enough = np.diff(starts) >= picked
        for j in range(picked):
            first[low:low + step, j][enough] = column[order[starts[:-1][enough] + j]]
        for i in np.flatnonzero(~enough):
            first[low + i] = np.argsort(ranks[i], kind="stable")[:picked]
    first.sort(axis=1)
    value = np.zeros(SKETCHES, dtype=np.uint64)
    for j in range(picked):
        value = _mixed(value * _FACTORS + hashes[first[:, j]] + np.uint64(j))
    return (value >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of sketches that agree, from 0 to 1; 1 for equal texts."""
    return float(np.mean(a == b))


def with_neighbours(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows (bucket, guest, doc_id, text) from which each document can see the next one by doc_id.

    Documents are dealt into ranges of doc_id of equal count. The first document of each range is also a
    guest in the range before (the first of all in the last), so no order over all rows is needed.
    """
    key = F.coalesce("doc_id", F.lit(-2**63))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)], 100 * buckets)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"),
                        F.size(F.filter(bounds, lambda bound: bound < key)).alias("bucket"))
    heads = sorted(tuple(r) for r in dealt.groupBy("bucket").agg(F.min("key")).collect())
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    hosts = docs.sparkSession.createDataFrame(before, "key long, host int")  # a row per bucket
    places = F.when(F.col("host").isNull(), F.array(F.struct("bucket", F.lit(0).alias("guest")))).otherwise(
        F.array(F.struct("bucket", F.lit(0).alias("guest")), F.struct(F.col("host").alias("bucket"), F.lit(1).alias("guest"))))
    return dealt.join(F.broadcast(hosts), "key", "left").select(F.inline(places), "key", "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text with its last quarter overwritten, and compare.

    The last quarter of the code points (rounded down) gives way to the first as many of the next document
    by doc_id (all, if it has fewer); the last document is followed by the first. Null texts count as empty. Rows
    without a doc_id come first; rows that share one follow each other in the order of their texts.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # bucket, doc_id, text, signature of the document that waits for the next
        for batch in slices(batches):
            out = []
            for bucket, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if guest and (last is None or last[0] != bucket):
                    continue
                sign = signature(text)
                if last is not None and last[0] == bucket:
                    _, last_id, last_text, last_sign = last
                    quarter = len(last_text) // 4
                    edited = last_text[:len(last_text) - quarter] + text[:quarter]
                    edited_sign = signature(edited)
                    out.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(),
                                last_sign.tobytes().hex(), edited_sign.tobytes().hex(),
                                likeness(last_sign, edited_sign), likeness(last_sign, sign)))
                last = None if guest else (bucket, doc_id, text, sign)
            columns = zip(*out) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    rows = with_neighbours(docs, buckets).repartition("bucket").sortWithinPartitions("bucket", "guest", "key", "text")
    return rows.select("bucket", "guest", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: fingerprints before and after an edit, and their likeness."""
    return edited_fingerprints(documents(spark, tables_dir))
