"""Find secrets in texts: by their form, and by how hard they would be to guess.

Assignments to credential names, access keys and long hexadecimal numbers are found by pattern. People also write
credentials in plain sentences ("the login is ..."), where most following words are harmless. There the value's guess
cost decides: the cheapest way to cut it into common words, dates, repeats, keyboard walks and characters tried one
by one, each with the number of guesses it takes. What no cheap way explains is a secret. Words cost
their rank in the corpus itself, counted over all texts without their credential values.

Spans count code points, the end is exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.llm.texts import documents, slices, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

# Names of credentials, followed by a value after a sign or a verb. Java and Python read this pattern alike.
NAMES = r"pass(?:word|wd|phrase|code)|pwd|pin|secret|token|credentials?|login|(?:api|access|private)[_ -]?key"
CONTEXT = (r"(?i)(?<![A-Za-z])(?:" + NAMES + r""")["']?(?:[ \t]{0,4}(?:=>|[:=])[ \t]{0,4}|[ \t]{1,4}(?:is|was)[ \t]{1,4})["']?([^\s"'<>]++)""")
_IN_CONTEXT = re.compile(CONTEXT, re.A)
_MAYBE = "(?i)" + NAMES + "|AKIA|(?-i:[0-9a-f]{24})"

WORDS = 30_000  # entries of the word list, the corpus's most frequent ones
WORD_CHARS = range(3, 21)
MIN_COST = 10.0  # decimal logarithm of the guesses from which a value counts as a secret

_SPANS = "array<struct<kind:string,start:int,end:int,value:string,cost:double>>"

# Guesses of each way to explain characters, as decimal logarithms.
_TRIED = {"digit": 1.0, "letter": math.log10(26), "other": 1.5}
_CASE = _LOOKALIKE = math.log10(2)
_REPEAT, _AGAIN = 1.0, 0.05  # begin to repeat the last few characters; each character so repeated
_WALK, _TURN, _STEP = math.log10(50), math.log10(5), 0.05  # a first key, a change of direction, a step straight on
_REPEATED = 4
_DATES = [(re.compile(r"(?:19|20)[0-9]{2}"), math.log10(120)),
          (re.compile(r"[0-9]{1,2}([-/.]?)[0-9]{1,2}\1(?:19|20)?[0-9]{2}"), math.log10(120 * 365 * 4)),
          (re.compile(r"(?:19|20)[0-9]{2}([-/.]?)[0-9]{1,2}\1[0-9]{1,2}"), math.log10(120 * 365 * 4))]
_LETTER_OF = str.maketrans("430157@$!", "aeoistasi")


def _keyboard() -> dict[str, tuple[int, int]]:
    """The direction from each key to its neighbours on a US keyboard, and between letters next to each other in the alphabet."""
    rows = [(0.0, "`1234567890-="), (1.5, "qwertyuiop[]"), (1.75, "asdfghjkl;'"), (2.25, "zxcvbnm,./")]
    keys = {key: (y, left + x) for y, (left, row) in enumerate(rows) for x, key in enumerate(row)}
    near = {chr(a) + chr(a + step): (9, step) for a in range(ord("b"), ord("z")) for step in (-1, 1)} | {"ab": (9, 1), "zy": (9, -1)}
    return near | {a + b: (y2 - y1, int(math.copysign(1, x2 - x1))) for a, (y1, x1) in keys.items() for b, (y2, x2) in keys.items()
                   if a != b and abs(y2 - y1) <= 1 and abs(x2 - x1) <= 1}


_DIRECTION = _keyboard()


def _tried(char: str) -> float:
    return _TRIED["digit" if char in "0123456789" else "letter" if char.isalpha() else "other"]


def word_cost(written: str, ranks: dict[str, int]) -> float | None:
    """Guesses for a span as one common word, also with capitals and look-alike characters; None if it is none."""
    lower = written.lower()
    plain = lower.translate(_LETTER_OF)
    rank = ranks.get(lower) or ranks.get(plain)
    if rank is None:
        return None
    capitals = sum(c.isupper() for c in written)
    cased = 0 if not capitals else 1 if capitals == len(written) or capitals == 1 and written[0].isupper() else capitals
    return math.log10(rank + 1) + cased * _CASE + sum(a != b for a, b in zip(lower, plain)) * _LOOKALIKE


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses for the cheapest segmentation of ``value``, in time linear in its length."""
    n = len(value)
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    wordlike = [c.isalpha() or c in "430157@$!" for c in value]
    best = [0.0] + [math.inf] * n
    walks: dict[tuple[int, int] | None, float] = {}  # cheapest walk that ends on the last key, by its direction
    repeats = [math.inf] * (_REPEATED + 1)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i, char in enumerate(value):
        here = best[i]
        reach(i + 1, here + _tried(char))
        way = _DIRECTION.get(lower[i - 1:i + 1]) if i else None
        steps = [cost + (_STEP if last in (None, way) else _TURN) for last, cost in walks.items()] if way else []
        walks = {None: here + _WALK} | ({way: min(steps)} if steps else {})
        if steps:
            reach(i + 1, walks[way])
        for back in range(1, min(i, _REPEATED) + 1):
            same = lower[i] == lower[i - back]
            repeats[back] = min(repeats[back], here + _REPEAT) + _AGAIN if same else math.inf
            reach(i + 1, repeats[back])
        if char in "0123456789":
            for pattern, cost in _DATES:
                if found := pattern.match(value, i):
                    reach(found.end(), here + cost)
        for end in range(i + 1, min(n, i + WORD_CHARS[-1]) + 1):
            if not wordlike[end - 1]:
                break
            if end - i in WORD_CHARS and (cost := word_cost(value[i:end], ranks)) is not None:
                reach(end, here + cost)
    return best[n]


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the three patterns that are long enough, by start, then kind: kind, start, end, the secret itself."""
    out = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    out += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_in(text: str, ranks: dict[str, int]) -> list[tuple[str, int, int, str, float | None]]:
    """All secrets of a text with their guess cost; values in a credential's context count where no pattern covers them."""
    base = base_spans(text)
    out = [(*s, guess_cost(s[3], ranks) if s[0] == "assign" else None) for s in base]
    starts, ends = [s[1] for s in base], list(accumulate((s[2] for s in base), max, initial=0))
    for m in _IN_CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)")
        start, end = m.start(1), m.start(1) + len(value)
        if value and ends[bisect_left(starts, end)] <= start and (cost := guess_cost(value, ranks)) >= MIN_COST:
            out.append(("guess", start, end, value, cost))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(docs: DataFrame, number: int = WORDS) -> dict[str, int]:
    """The ``number`` most frequent words of all texts with their ranks from 1, not counting credential values."""
    outside = F.regexp_replace(F.lower("text"), CONTEXT, " ")
    words = docs.select(F.explode(F.split(outside, r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word").between(WORD_CHARS[0], WORD_CHARS[-1])).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("level", F.floor(F.log2("n") * 4)), "words")
    # Most words are far too rare. The sizes of the levels, a few hundred at most, tell from which on words may be needed.
    needed, level = 0, None
    for level, size in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):
        needed += size
        if needed >= number:
            break
    top = counts.where(F.col("level") >= F.lit(level)).orderBy(F.desc("n"), "word").limit(number)
    return {row.word: rank for rank, row in enumerate(top.collect(), 1)}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``secrets``: kind, start, end, value and guess cost, by start and kind.

    A null or empty text has none. All other columns stay, but one already named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    ranks = common_words(docs)
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"secrets {_SPANS}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("cost", pa.float64())]))
        names = ("kind", "start", "end", "value", "cost")
        for batch in slices(batches):
            texts = batch.column("text")
            maybe = pc.match_substring_regex(texts, _MAYBE).to_pylist()
            found = [[dict(zip(names, s)) for s in secrets_in(texts[i].as_py(), ranks)] if likely else [] for i, likely in enumerate(maybe)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, schema)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind, and where they stand."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return find_secrets(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), number("guess"))
