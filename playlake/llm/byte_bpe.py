"""Encode texts to token ids with byte-level byte-pair encoding, and decode them.

Texts are split by the vocabulary's pattern. Pieces that are no token themselves are merged in matrices:
one padded row per distinct piece, rows of similar length together. Each round every row merges
its leftmost pair of lowest rank, found through a hash table of pairs; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.pair_table import PairTable
from playlake.llm.texts import documents, slices

# The split pattern published with the rank files; \s is Unicode's White_Space there.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same split for texts that fit Latin-1, on which the standard library's matcher is twice as fast.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+"
                 rf"|[{_S}]+(?![^{_S}])|[{_S}]+")
NO_RANK = np.int32(2**31 - 1)
LONG_PIECE = 512
MAX_CACHED = 500_000


class ByteEncoder:
    """Byte-pair encoder for a rank file of lines "base64-token rank"."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {self.ranks[token[:k]] << 32 | self.ranks[token[k:]]: rank for token, rank in self.ranks.items()
                 for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks}
        self.pairs = PairTable(missing=int(NO_RANK), slots=1 << (4 * len(pairs)).bit_length())
        self.pairs.add(np.array(list(pairs), dtype=np.int64), np.array(list(pairs.values()), dtype=np.int64))
        self.latin, self.any = re.compile(LATIN_PATTERN), regex.compile(PATTERN)
        self.cache: dict[str, tuple[int, ...]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (and id) of the token that each pair merges to; padding never merges."""
        out = self.pairs.get((left.astype(np.int64) << 32 | np.maximum(right, 0)).ravel()).reshape(left.shape)
        return np.where((left < 0) | (right < 0), NO_RANK, out).astype(np.int32)

    def merge_rows(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece, all pieces of a length bucket merged together."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.full((len(pieces), int(sizes.max())), -1, dtype=np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        out: list[list[int]] = [[]] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                merged = int(sizes.max()) - ids.shape[1]
                for row, size, found in zip(rows[done].tolist(), sizes[rows[done]].tolist(), ids[done].tolist()):
                    out[row] = found[:size - merged]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for side in (-1, 0):
                there = (at + side >= 0) & (at + side < ranks.shape[1])
                row, column = each[there], at[there] + side
                ranks[row, column] = self._rank(ids[row, column], ids[row, column + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one very long piece, the next pair taken from a heap."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self._rank(ids[:-1], ids[1:])
        ids, after, before = ids.tolist(), [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks.tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            other = after[at]
            if ids[at] != left or other < 0 or ids[other] != right:
                continue
            ids[at], ids[other] = rank, -1
            after[at] = after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b >= 0:
                    pair = ids[a], ids[b]
                    if pair not in known:
                        known[pair] = int(self._rank(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if known[pair] != NO_RANK:
                        heapq.heappush(heap, (known[pair], a, *pair))
        return [i for i in ids if i >= 0]

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not cached yet."""
        buckets: dict[int, list[str]] = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self.cache[piece] = (rank,)
            elif len(data) > LONG_PIECE:
                self.cache[piece] = tuple(self.merge_long(data))
            else:
                buckets[(len(data) - 1).bit_length()].append(piece)
        for bucket in buckets.values():
            for start in range(0, len(bucket), 4096):
                part = bucket[start:start + 4096]
                for piece, ids in zip(part, self.merge_rows([p.encode() for p in part])):
                    self.cache[piece] = tuple(ids)

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded separately."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any.findall(text)
        return self.latin.findall(text)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; null counts as empty."""
        pieces = [self.split(text or "") for text in texts]
        if len(self.cache) > MAX_CACHED:
            self.cache.clear()
        self._learn({p for of in pieces for p in of}.difference(self.cache))
        found = self.cache.__getitem__
        return [list(chain.from_iterable(map(found, of))) for of in pieces]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[int, ByteEncoder] = {}


def _encoder(name: int, ranks: bytes) -> ByteEncoder:
    """This worker's encoder, kept with its cached pieces for the next tasks."""
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = ByteEncoder(ranks)
    return _loaded[name]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs``; null and empty texts have no ids."""
    name = hash(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = _encoder(name, ranks).encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded binary): the bytes that the ids of each row stand for; null ids count as none."""
    name = hash(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                data = [_encoder(name, ranks).decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoding_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens, the digest of their ids, and the digest of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    out = decode(encode(documents(spark, tables_dir), ranks), ranks)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
