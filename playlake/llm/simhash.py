"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints are close.

Fingerprints that differ in at most ``d`` bits are cut into ``d // 2 + 1`` segments, so that one segment
differs in at most one bit. Each segment is indexed once per bit with that bit blanked; two segments that
differ in at most one bit meet under one such key, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.components import connected_components
from playlake.llm.texts import ASCII_SPACE, UPPER, documents, slices, sorted_groups
from playlake.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_NORMALISE = bytes.maketrans(UPPER.encode() + ASCII_SPACE.encode(), UPPER.lower().encode() + b" " * len(ASCII_SPACE))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the XXH64 hashes of all shingles.

    Words are separated by ASCII white space and A-Z lower-cased. A text of fewer words is one shingle;
    a text without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_NORMALISE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = min(shingle_words, len(words)) - 1
    stops = (ends[last:] - 1).tolist()
    starts = [0, *ends.tolist()][:len(stops)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect everything in ``prints`` linked by steps of at most ``distance`` bits.

    A breadth-first walk: at most one pair per fingerprint comes out, however many are close.
    """
    links: list[tuple[int, int]] = []
    open_ = np.arange(len(prints))
    while len(open_) > 1:
        frontier, open_ = [int(open_[0])], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            near = np.bitwise_count(prints[open_] ^ prints[at]) <= distance
            found = open_[near].tolist()
            links += [(at, other) for other in found]
            frontier += found
            open_ = open_[~near]
    return links


def close_links(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the ids of ``nodes`` (node, fingerprint; distinct fingerprints), enough to
    connect all fingerprints that are within ``distance`` bits of each other, directly or by steps."""
    segments = distance // 2 + 1
    width = -(-64 // segments)
    bit = F.col("bit")
    low = (F.floor(bit / width) * width).cast("int")
    value = F.call_function("shiftrightunsigned", "fingerprint", low).bitwiseAND(F.lit(2**width - 1 if width < 64 else -1))
    blank = F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit - low))
    keyed = (nodes.select("node", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .select(F.xxhash64("bit", value.bitwiseAND(blank)).alias("key"), "fingerprint", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[int] = []
        b: list[int] = []
        for prints, ids in sorted_groups(batches):
            for i, j in spanning_links(prints.view(np.uint64), distance):
                a.append(ids[i])
                b.append(ids[j])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed 64-bit) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that differ in at most
    ``distance`` bits. Equal fingerprints are one node, so copies cost nothing beyond their fingerprint.
    Null, empty and blank texts share fingerprint 0. A row without a doc_id belongs to the group of its
    fingerprint but never names it; the group's id is null if no row has one.
    """
    prints = checkpointed(with_fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(close_links(nodes.where(F.col("node").isNotNull()), distance))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    out = near_duplicate_groups(documents(spark, tables_dir))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
