"""The audit of sources against a plain count over all texts."""

import os
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq

from playlake.llm import source_audit
from playlake.llm.source_audit import divergence, divergence_report, term_counts
from playlake.llm.texts import stored

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(rows, least):
    """(lang, source) -> term -> occurrences, and lang -> kept terms."""
    times, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        times[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    return times, {lang: {t for t, n in held.items() if n >= least} for lang, held in holders.items()}


def plain(rows, least=30, top=50):
    times, kept = plain_counts(rows, least)
    shares, of_lang = {}, {}
    for lang, terms in kept.items():
        whole = Counter()
        for (other, source), count in times.items():
            if other == lang:
                size = sum(count[t] for t in terms)
                shares[lang, source] = {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(terms)) for t in terms}
                whole.update({t: count[t] for t in terms})
        of_lang[lang] = {t: 1 + 10**9 * (whole[t] + 5) // (sum(whole.values()) + 5 * len(terms)) for t in terms}
    out = set()
    for (lang, source), p in shares.items():
        pairs = [(-sum(abs(p[t] - q[t]) for t in p), item) for (other, item), q in shares.items() if other == lang and item != source]
        terms = [(of_lang[lang][t] - p[t], t) for t in p if times[lang, source][t] and p[t] > of_lang[lang][t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda f: (f[0], f[1].encode()))
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= top}
    return out


def test_report_equals_plain_count(spark):
    for scale in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        table = pq.read_table(f"{path}/documents.parquet").to_pydict()
        expected = plain(list(zip(table["lang"], table["source"], table["text"])))
        got = [tuple(r) for r in divergence_report(spark, path).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_odd_rows(spark):
    rows = [("en", "a", "The the. (the) foo-foo bar é　É KK 12 x1y"), ("en", "a", None), (None, None, "the"), ("en", "b", ""), ("en", None, " \t"),
            ("en", "b", "foo, foo"), ("de", "a", "!?"), ("de", "c", "12"), ("en", "b", "the " * 3000 + "end"), ("en", "b", "the"), ("en", "b", "the")]
    docs = spark.createDataFrame([(*r, i, 1) for i, r in enumerate(rows)], "lang string, source string, text string, block int, term int")
    times, kept = plain_counts(rows, 2)
    got = {(r.lang, r.source, r.term): r.occurrences for r in term_counts(docs, 2).collect()}
    assert got == {(*group, t): n for group, count in times.items() for t, n in count.items() if t in kept[group[0]]}
    assert got["en", "a", "the"] == 3 and got["en", "b", "foo"] == 2
    found = divergence(docs, 2, 1).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == plain(rows, 2, 1)
    assert divergence(docs.limit(0)).count() == 0


def test_blocks_are_read_one_at_a_time(spark, monkeypatch):
    """A block of documents takes megabytes, so a task must not need to hold all blocks of a file."""
    tables = {}

    def keep(df, name, **options):
        tables[name] = stored(df, name, **options)
        return tables[name]

    monkeypatch.setattr(source_audit, "stored", keep)
    docs = spark.createDataFrame([("en", "a", f"word{i} and more") for i in range(8)], "lang string, source string, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert term_counts(docs, 1).count() > 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(urlparse(f).path) for f in tables["chunks"].inputFiles()]
    assert sum(f.metadata.num_rows for f in files) == 8
    assert all(f.metadata.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))
