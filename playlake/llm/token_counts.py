"""Count the tokens of texts with a tokenizer compiled to finite-state transducers.

Two deterministic transducers replace tokenization of words by merging. The first cuts text into words:
it has five states, so a chunk of text is a map from entry state to exit state, and the maps of all
chunks compose in a parallel prefix scan. The second reads the bytes of a word; each transition carries the
number of tokens that the byte adds (or takes back, when it completes a longer token), and a word's
count is the sum. Its states are built when first reached and shared by all words.

Why a state is enough: in byte-pair encoding a row of tokens is the encoding of its text exactly if no
merge crosses any seam between neighbours. So the last token of each prefix follows from the last tokens
at the prefixes that a vocabulary entry can still reach back to, and a state holds just those.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.pair_table import PairTable
from playlake.llm.texts import documents, slices

MAX_TOKENS = 2048
MAX_STATES = 1_000_000
CHUNK = 64

# Symbols of the word cutter. An apostrophe that starts a contraction ('s 't 'm 'd, 're 've 'll) is told
# apart by the letters after it.
SPACE, LETTER, NUMBER, OTHER, SHORT, LONG = range(6)
# States: at a word's edge, in a run of letters, in a run of other marks, one or two letters before a
# contraction's end.
EDGE, LETTERS, MARKS, ONE_LEFT, TWO_LEFT = range(5)
NEXT_STATE = np.array([
    [EDGE, LETTERS, EDGE, MARKS, ONE_LEFT, TWO_LEFT],
    [EDGE, LETTERS, EDGE, MARKS, ONE_LEFT, TWO_LEFT],
    [EDGE, LETTERS, EDGE, MARKS, MARKS, MARKS],
    [EDGE] * 6,
    [ONE_LEFT] * 6,
], dtype=np.int8)
STARTS_WORD = np.array([
    [0, 1, 1, 1, 1, 1],
    [0, 0, 1, 1, 1, 1],
    [0, 1, 1, 0, 0, 0],
    [0] * 6,
    [0] * 6,
], dtype=bool)


def scan_states(symbols: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """State of the word cutter before each symbol, starting at a word's edge."""
    n = len(symbols)
    columns = np.full(-(-n // chunk) * chunk, SPACE, dtype=np.int16)
    columns[:n] = symbols
    columns = np.ascontiguousarray(columns.reshape(-1, chunk).T)
    flat = NEXT_STATE.astype(np.int16).ravel() * 6
    maps = np.repeat(np.arange(5, dtype=np.int16)[:, None] * 6, columns.shape[1], axis=1)
    for column in columns:
        maps = flat[maps + column]
    maps = maps.T // 6
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.r_[EDGE, maps[:-1, EDGE]].astype(np.int16) * 6
    out = np.empty_like(columns)
    for k, column in enumerate(columns):
        out[k] = state
        state = flat[state + column]
    return out.T.ravel()[:n] // 6


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Symbol of every code point."""
    out = np.full(0x110000, OTHER, dtype=np.int8)
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for symbol, kind in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(kind, points):
            out[np.frombuffer(run[0].encode("utf-32-le"), dtype=np.uint32)] = symbol
    return out


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [names[b] for b in range(256)]


class WordTransducer:
    """Token counts of words under a byte-level merge vocabulary whose tokens mark word ends."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        end = model["model"]["end_of_word_suffix"]
        ids = model["model"]["vocab"]
        self.special = [t["content"] for t in model["added_tokens"]]
        characters = _byte_characters()
        byte = {c: b for b, c in enumerate(characters)}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for name, token in ids.items():
            of = self.final if name.endswith(end) else self.inner
            of[bytes(byte[c] for c in name.removesuffix(end))] = token
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            self.rank[ids[a], ids[b]] = rank
            self.parts[ids[a + b]] = rank, ids[a], ids[b]
        self.reach = {t[:k] for t in (*self.inner, *self.final) for k in range(len(t))}
        self.reset()

    def reset(self) -> None:
        """Forget the states built so far."""
        self.table = PairTable()
        start = (b"", ((None, 0),))
        self.states = [start]
        self.number = {start: 0}
        self.seams: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one side of ``token`` while it was built, each with the rank of the
        merge that ended it; the latest first."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out
            until, token = self.parts[token][0], self.parts[token][side]

    def apart(self, left: int | None, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens, at any moment of building them."""
        if left is None:
            return True
        known = self.seams.get((left, right))
        if known is None:
            known = True
            before, after = self._edge(left, 2), self._edge(right, 1)
            i = j = 0
            while known and i < len(before) and j < len(after):
                (a, a_until), (b, b_until) = before[i], after[j]
                rank = self.rank.get((a, b))
                # Equal merges run from the left, so the seam goes before a merge inside the right token.
                if rank is not None and rank < a_until and rank <= b_until:
                    known = False
                a_from, b_from = self.parts.get(a, (-1,))[0], self.parts.get(b, (-1,))[0]
                i, j = i + (a_from >= b_from), j + (b_from >= a_from)
            self.seams[left, right] = known
        return known

    def _step(self, state: int, byte: int, last: bool) -> int:
        """Build one transition: next state and added tokens, packed into one number."""
        window, seams = self.states[state]
        text = window + bytes([byte])
        tokens = self.final if last else self.inner
        for size in range(len(text), 0, -1):
            token = tokens.get(text[-size:])
            if token is not None and self.apart(seams[size - 1][0], token):
                break
        else:
            raise ValueError(f"no token ends {text!r}")
        added = seams[size - 1][1] + 1
        if last:
            return added + 32768
        while text not in self.reach:
            text = text[1:]
        new = text, ((token, 0), *((t, n - added) for t, n in seams[:len(text)]))
        number = self.number.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        return number << 16 | added + 32768

    def count(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word text[start:end], all words advancing one byte at a time."""
        total = np.zeros(len(starts), dtype=np.int64)
        order = np.argsort(starts - ends, kind="stable")
        at, stop = starts[order], ends[order]
        sizes = stop - at
        state = np.zeros(len(order), dtype=np.int64)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -k, side="left"))
            where = at[:live] + k
            keys = state[:live] << 9 | (where == stop[:live] - 1).astype(np.int64) << 8 | text[where]
            values = self.table.get(keys)
            if (new := np.unique(keys[values < 0])).size:
                steps = [self._step(key >> 9, key & 255, bool(key & 256)) for key in new.tolist()]
                self.table.add(new, np.array(steps, dtype=np.int64))
                values = self.table.get(keys)
            state[:live] = values >> 16
            total[order[:live]] += (values & 65535) - 32768
        return total


def _normalise(text: str) -> str:
    text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def count_tokens(texts: list[str | None], transducer: WordTransducer) -> np.ndarray:
    """Tokens of each text; null counts as empty. Special tokens written out in a text count as one."""
    special = np.zeros(len(texts), dtype=np.int64)
    clean = []
    for i, text in enumerate(texts):
        text = text or ""
        for token in transducer.special:
            if token in text:
                special[i] += text.count(token)
                text = text.replace(token, " ")
        clean.append(_normalise(text))
    joined = " ".join([*clean, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    symbols = _classes()[points]
    after = np.r_[points[1:], np.zeros(2, dtype=np.uint32)]
    quote = np.flatnonzero(points == ord("'"))
    one, two = after[quote], after[quote + 1]
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]
    symbols[quote[np.isin(one.astype(np.int64) << 21 | two, pair)]] = LONG
    starting = STARTS_WORD[scan_states(symbols), symbols]
    inside = symbols != SPACE
    offsets = np.r_[0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))]
    first = np.flatnonzero(starting)
    ending = np.flatnonzero(inside & np.r_[starting[1:] | ~inside[1:], True]) + 1
    text = np.frombuffer(joined.encode(), dtype=np.uint8)
    counts = np.r_[0, np.cumsum(transducer.count(text, offsets[first], offsets[ending]))]
    edges = np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in clean)]))
    return special + counts[edges[1:]] - counts[edges[:-1]]


_loaded: dict[int, WordTransducer] = {}


def with_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``; null texts count as empty.

    The vocabulary is read here and travels with the tasks. A worker keeps the states it has built
    for its next batches and starts afresh when there are over a million.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    name = hash(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded.clear()
            _loaded[name] = WordTransducer(vocabulary)
        transducer = _loaded[name]
        for batch in slices(batches):
            if len(transducer.states) > MAX_STATES:
                transducer.reset()
            counts = count_tokens(batch.column("text").to_pylist(), transducer)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: size in bytes and tokens, and whether it is too long for one training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = with_token_counts(documents(spark, tables_dir), path)
    return out.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
