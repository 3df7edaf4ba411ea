"""Tell the language of texts by fusing all evidence with Bayes' rule.

Four sources are multiplied: the likelihood of the text under character statistics of each language, the
language that the markup declares, the country of the address suffix, and a prior for the host. Host priors
are counts of what the texts of a host look like, smoothed towards the host's domain, and that towards
the whole corpus; a row's own text is taken out of its prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from playlake.llm.texts import documents, slices
from playlake.operators.spread import spread_join
from playlake.session import checkpointed
from playlake.sources.tables import read_table

SAMPLE_ROWS = 2000
TEXT_WEIGHT = 0.1
MAX_EVIDENCE = 30.0
DECLARED_RELIABLE = 0.9
SUFFIX_RELIABLE = 0.8
SMOOTHING = 10.0
UNKNOWN = "und"
UNNAMED = "mis"  # a language that no row names
UNKNOWN_PRIOR = 1e-4
_BITS = 16

# Languages mainly written under a country's address suffix.
SUFFIX_LANGUAGES = {"at": "de", "de": "de", "ar": "es", "cl": "es", "co": "es", "es": "es", "mx": "es", "pe": "es",
                    "fr": "fr", "au": "en", "ie": "en", "nz": "en", "uk": "en", "us": "en"}


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte trigram that holds no ASCII mark or digit but blanks, and the text it is from."""
    rows = [b" " + (t or "").lower().encode().translate(_LETTERS) + b"  " for t in texts]
    data = np.frombuffer(b"".join([*rows, b"   "]), dtype=np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    a, b, c = data[:-2], data[1:-1], data[2:]
    blank = ord(" ")
    worth = np.flatnonzero((b != blank)[:len(row)])
    packed = a[worth] << 16 | b[worth] << 8 | c[worth]
    return (packed * np.uint32(2654435761) >> np.uint32(32 - _BITS)).astype(np.int64), row[worth]


_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class TextModel:
    """Log-likelihoods of trigrams per language; the last column is text of no language (all trigrams alike)."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        shares = (counts + 0.01) / (counts + 0.01).sum(axis=0)
        self.table = np.c_[np.log(shares), np.full(len(shares), -_BITS * np.log(2))].astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Evidence of each text for each language, 0 for the likeliest. Neighbouring trigrams repeat each
        other's evidence, so it is damped and bounded."""
        grams, row = trigrams(texts)
        sums = np.stack([np.bincount(row, self.table[grams, j], len(texts)) for j in range(len(self.languages))], axis=1)
        return np.maximum(TEXT_WEIGHT * (sums - sums.max(axis=1, keepdims=True)), -MAX_EVIDENCE)


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, unnamed: bool = False) -> TextModel:
    """Fit the text model on the rows of ``sample_rows`` different (text, lang), chosen by the hash of the text.

    Every language of the sample becomes a class. With ``unnamed``, what several texts without a language have in
    common becomes one more. Only trigram counts leave the tasks.
    """
    lang = F.coalesce("lang", F.lit(UNNAMED)) if unnamed else F.col("lang")
    rows = labelled.select("text", lang.alias("lang"), F.xxhash64("text").alias("h")).where("text is not null and lang is not null")
    last = rows.select("h", "lang").distinct().orderBy("h", "lang").limit(sample_rows).agg(F.max("h")).first()[0]
    sample = rows.where(F.col("h") <= F.lit(last)).dropDuplicates(["h", "lang"]).select("text", "lang").repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist())
            grams, row = trigrams(batch.column("text").to_pylist())
            for lang in set(langs.tolist()):
                of = np.bincount(grams[langs[row] == lang], minlength=1 << _BITS)
                if lang == UNNAMED:  # each text counts once
                    held = np.unique(row[langs[row] == lang] << _BITS | grams[langs[row] == lang])
                    of = np.bincount(held & (1 << _BITS) - 1, minlength=1 << _BITS)
                counts[lang] = counts.get(lang, 0) + of
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(counts), pa.string()),
                                          "counts": pa.array([c.tolist() for c in counts.values()], pa.list_(pa.int64()))})

    total: dict[str, np.ndarray] = {}
    for lang, counts in sample.mapInArrow(run, "lang string, counts array<bigint>").collect():
        total[lang] = total.get(lang, 0) + np.array(counts)
    if UNNAMED in total and not (total[UNNAMED] > 1).any():
        del total[UNNAMED]
    elif UNNAMED in total:  # what only one text has may be noise
        total[UNNAMED] = np.where(total[UNNAMED] > 1, total[UNNAMED], 0)
    languages = sorted(total)
    return TextModel(languages, np.stack([total[x] for x in languages], axis=1) if languages else np.ones((1 << _BITS, 0)))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """Language of each row of (key..., text, declared, suffix, host, domain): every column but the text,
    plus ``language`` and ``probability``.

    Any of the columns may be null and then gives no evidence. ``declared`` is compared by its first part,
    in lower case ("de-AT" is "de"). A text without letters rests on the other evidence; with none at all, or
    if it looks like no language, the answer is "und".
    """
    names = model.languages
    kept = [c for c in rows.columns if c != "text"]
    schema = rows.select(*kept).schema.add("evidence", ArrayType(DoubleType())).add("looks", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(batch.column("text").to_pylist())
            looks = np.exp(scores) * [UNKNOWN_PRIOR if n == UNKNOWN else 1.0 for n in names]
            looks /= looks.sum(axis=1, keepdims=True)
            own = [pa.array(x.tolist(), pa.list_(pa.float64())) for x in (scores, looks)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *own], names=[*kept, "evidence", "looks"])

    scored = checkpointed(rows.mapInArrow(run, schema))
    each = range(len(names))
    counts = F.array(*(F.coalesce(F.sum(F.col("looks")[i]), F.lit(0.0)) for i in each))
    everywhere = F.array(*map(F.lit, scored.agg(counts).first()[0]))  # one number per language
    domains = scored.where("domain is not null").groupBy("domain").agg(counts.alias("domain_looks"))
    hosts = scored.where("host is not null").groupBy("host").agg(counts.alias("host_looks"))
    joined = scored.withColumn("all_looks", everywhere)
    joined = spread_join(spread_join(joined, domains, ["domain"], "left"), hosts, ["host"], "left")

    def smoothed(level: str, i: int, prior: Column) -> Column:
        others = [F.greatest(F.coalesce(F.col(level)[j] - F.col("looks")[j], F.lit(0.0)), F.lit(0.0)) for j in each]
        return (others[i] + SMOOTHING * prior) / (sum(others[1:], others[0]) + SMOOTHING)

    declared = F.lower(F.regexp_extract("declared", "^[A-Za-z]+", 0))
    country = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))[F.lower("suffix")]

    def told(said: Column, i: int, reliable: float) -> Column:
        """Log-likelihood of an outside statement if the language is the i-th; a statement about a language that
        is no class says nothing."""
        miss = (1 - reliable) / max(1, len(names) - 2)
        return F.when(said.isin(*names[:-1]), F.log(F.when(said == names[i], reliable).otherwise(miss))).otherwise(0.0)

    logs = []
    for i in each:
        base = F.lit(UNKNOWN_PRIOR if names[i] == UNKNOWN else 1.0 / max(1, len(names) - 1))
        prior = smoothed("host_looks", i, smoothed("domain_looks", i, smoothed("all_looks", i, base)))
        logs.append(F.col("evidence")[i] + F.log(prior) + told(declared, i, DECLARED_RELIABLE) + told(country, i, SUFFIX_RELIABLE))
    out = joined.select(*kept, F.array(*logs).alias("_logs"))
    total = F.aggregate(F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))), F.lit(0.0), lambda a, b: a + b)
    place = F.array_position("_logs", F.array_max("_logs")).cast("int")
    return out.select(*kept, F.element_at(F.array(*map(F.lit, names)), place).alias("language"), (1 / total).alias("probability"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents carry a declared language and a source, which plays the host's part."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                       F.col("source").cast("string").alias("host"), F.lit("documents").alias("domain"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language and address parts of raw web pages."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    page = pages.select("page_id", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("declared"),
                        F.when(host != "", host).alias("host"))
    return page.select("page_id", "text", "declared", F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"),
                       "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"))


def without_language(docs: DataFrame) -> DataFrame:
    """Ids of the documents that look like noise.

    A text is no noise if it resembles the texts of a language that documents declare, or other texts that declare
    none. Nor is one that is mostly written in letters beyond A-Z, which may be the only one of its language. Without any
    two texts to learn from, nothing is noise.
    """
    model = fit(docs, unnamed=True)
    if model.languages == [UNKNOWN]:
        return docs.select("doc_id").limit(0)
    plain, letters = (F.length(F.regexp_replace("text", f"[^{kind}]", "")) for kind in ("A-Za-z", r"\p{L}"))
    foreign = docs.select("doc_id", "text").where(plain * 2 < letters).select("doc_id")
    return identify(document_evidence(docs), model).where(F.col("language") == UNKNOWN).select("doc_id").join(foreign, "doc_id", "left_anti")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page; ``doc_id`` or ``page_id`` says which."""
    docs, pages = documents(spark, tables_dir), read_table(spark, tables_dir, "pages")
    both = document_evidence(docs).unionByName(page_evidence(pages), allowMissingColumns=True)
    return identify(both, fit(docs)).select("doc_id", "page_id", "host", "language", "probability")
