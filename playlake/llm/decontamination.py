"""Find documents that contain benchmark passages, also slightly edited ones.

A passage of ``m`` bytes with ``k`` edits still shares ``m - q + 1 - q * k`` of its q-grams with its source, all
on nearby diagonals (position in the document minus position in the passage). Shared q-grams are
counted in overlapping diagonal bands; regions that reach the bound are aligned within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.texts import ASCII_SPACE, UPPER, documents, slices
from playlake.sources.tables import read_table

Q = 8
EDIT_SHARE = 0.1
EDITED_BYTES = 48  # shorter passages are too common to tell a leak by anything but an exact match
BLOCK_BYTES = 4 << 20
MEETINGS = 1 << 22

_PLAIN = bytes.maketrans(UPPER.encode() + ASCII_SPACE.encode() + b"\0", UPPER.lower().encode() + b" " * (len(ASCII_SPACE) + 1))
_SLOTS = 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased and every ASCII white space a blank; lengths stay."""
    return (text or "").encode().translate(_PLAIN)


def _grams(data: bytes) -> np.ndarray:
    """The q-gram at each byte as one number, without copying."""
    return np.ndarray((max(0, len(data) - Q + 1),), dtype="<u8", buffer=data, strides=(1,)) if len(data) >= Q else np.empty(0, dtype="<u8")


def align(passages: list[bytes], regions: list[bytes]) -> list[tuple[int, int, int]]:
    """Best place of each passage in its region: (edits, start, end).

    All pairs advance together, one passage byte at a time. A region starts on the first diagonal of its band,
    so each step only looks at the columns within the band's width.
    """
    order = sorted(range(len(passages)), key=lambda i: -len(passages[i]))
    sizes = np.array([len(passages[i]) for i in order])
    width = max(0, *(len(r) - len(p) for p, r in zip(passages, regions)))
    text = np.zeros((len(order), int(sizes[0]) + width + 1), dtype=np.uint8)
    wanted = np.zeros((len(order), int(sizes[0])), dtype=np.uint8)
    for row, i in enumerate(order):
        text[row, :len(regions[i])] = np.frombuffer(regions[i], dtype=np.uint8)
        wanted[row, :sizes[row]] = np.frombuffer(passages[i], dtype=np.uint8)
    edit = 1 << 32  # a cell holds edits and, below them, where the match began
    insertions = np.arange(width + 1) * edit
    best = np.tile(np.arange(width + 1), (len(order), 1))
    for i in range(int(sizes[0])):
        live = int(np.searchsorted(-sizes, -i, side="left"))
        here = best[:live] + (text[:live, i:i + width + 1] != wanted[:live, i, None]) * edit
        here[:, :-1] = np.minimum(here[:, :-1], best[:live, 1:] + edit)
        best[:live] = np.minimum.accumulate(here - insertions, axis=1) + insertions
    out: list[tuple[int, int, int]] = [(0, 0, 0)] * len(order)
    for i, size, end, cell in zip(order, sizes.tolist(), best.argmin(axis=1).tolist(), best.min(axis=1).tolist()):
        out[i] = cell >> 32, cell & 0xFFFFFFFF, size + end
    return out


class Passages:
    """Benchmark passages indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.data = [plain(t) for _, t in items]
        sizes = np.array([len(d) for d in self.data], dtype=np.int64)
        # No more edits than leave at least one shared q-gram.
        self.budget = np.minimum((sizes * EDIT_SHARE).astype(np.int64), np.maximum(sizes - Q, 0) // Q)
        self.budget[sizes < EDITED_BYTES] = 0
        self.least = sizes - Q + 1 - Q * self.budget
        self.band = self.budget + 1
        grams = [_grams(d) for d in self.data]
        every = np.concatenate([*grams, np.empty(0, dtype="<u8")])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        offset = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, dtype=np.int64)]).astype(np.int64)
        order = np.argsort(every, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.count = np.diff(np.r_[self.first, len(every)])
        self.maybe = np.zeros(1 << _SLOTS, dtype=bool)
        self.maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * _ODD) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def search(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each passage found in ``data``, at its best place in each region."""
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        same = self.grams[known] == grams[at] if len(self.grams) else np.zeros(0, dtype=bool)
        at, known = at[same], known[same]
        # Repeats in the text meet all repeats in a passage, so they are counted in parts of a bounded size.
        bands, shares = [], []
        met = np.cumsum(self.count[known])
        cuts = np.searchsorted(met, np.arange(0, (met[-1] if len(met) else 0) + MEETINGS, MEETINGS), side="right")
        for low, high in zip(cuts[:-1], cuts[1:]):
            count = self.count[known[low:high]]
            where = np.repeat(self.first[known[low:high]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            item = self.item[where]
            band = (np.repeat(at[low:high], count) - self.offset[where]) // self.band[item] + (1 << 20)
            band, shared = np.unique(item << 40 | band, return_counts=True)
            bands.append(band)
            shares.append(shared)
        band, place = np.unique(np.concatenate([*bands, np.empty(0, dtype=np.int64)]), return_inverse=True)
        shared = np.bincount(place, weights=np.concatenate([*shares, np.empty(0)]), minlength=len(band)).astype(np.int64)
        following = np.r_[band[1:] == band[:-1] + 1, False]
        pairs = shared + np.where(following, np.r_[shared[1:], 0], 0)
        keys = band[pairs >= self.least[band >> 40]]
        out: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for start in range(0, len(keys), 512):
            part = keys[start:start + 512]
            items, lows = (part >> 40).tolist(), ((part & (1 << 40) - 1) - (1 << 20)) * self.band[part >> 40]
            begins = np.maximum(lows, 0).tolist()
            stops = (lows + 2 * self.band[items] + [len(self.data[i]) for i in items]).tolist()
            places = align([self.data[i] for i in items], [data[a:b] for a, b in zip(begins, stops)])
            for item, begin, (edits, a, b) in zip(items, begins, places):
                place = item, begin + a
                if edits <= self.budget[item] and (place not in out or edits < out[place][3]):
                    out[place] = item, begin + a, min(len(data), begin + b), edits
        return list(out.values())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for every benchmark passage found in a document.

    Up to a tenth of a passage's bytes may be edited; case and the kind of white space don't count.
    Passages under ``EDITED_BYTES`` must match exactly; those shorter than one q-gram and null ones are left out. Offsets
    are in code points. The benchmark is a stated set of queries: it is read in blocks of a bounded size, and
    every block is searched in all documents. Repeated passages are reported once for each item_id.
    """

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for batch in slices(batches):
                texts = batch.column("text").to_pylist()
                rows = [plain(t) for t in texts]
                # One search over the whole slice; a gap as wide as any band keeps documents apart.
                gap = b"\0" * (Q + 2 * int(passages.band.max()))
                starts = np.cumsum([0, *(len(r) + len(gap) for r in rows)])
                ids, out = batch.column("doc_id").to_pylist(), []
                for item, a, b, edits in passages.search(gap.join([*rows, b""])):
                    row = int(np.searchsorted(starts, b - 1, side="right")) - 1
                    data, base = (texts[row] or "").encode(), int(starts[row])
                    a, b = (len(data[:max(0, x - base)].decode(errors="ignore")) for x in (a, b))
                    out.append((ids[row], passages.ids[item], a, b, edits))
                columns = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, start long, end long, edits long")

    found, block, size = None, [], 0
    asked = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= Q).distinct()
    for item_id, text in asked.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size > BLOCK_BYTES:
            found, block, size = (search(block) if found is None else found.unionByName(search(block))), [], 0
    if block or found is None:
        last = search(block) if block else docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, start long, end long, edits long")
        found = last if found is None else found.unionByName(last)
    return found


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents, with its place and number of edits."""
    return find_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
