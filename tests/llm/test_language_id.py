"""Language identification: held-out accuracy and the pull of each kind of evidence. Single texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from playlake.llm import language_id as li


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return li.fit(docs.where("doc_id % 2 = 0"), 300)


COLUMNS = "id int, text string, declared string, suffix string, host string, domain string"


def test_held_out_accuracy(docs, model):
    other = docs.where("doc_id % 2 = 1").select("doc_id", "lang", "text", *(F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host", "domain")))
    right = li.identify(other, model).agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_pages_agree_with_their_markup(spark, model):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    got = li.identify(li.page_evidence(pages), model)
    assert got.count() == pages.count()
    assert got.agg(F.avg((F.col("language") == F.col("declared")).cast("int"))).first()[0] > 0.95


def test_evidence_counts(spark, docs, model):
    german = docs.where("lang = 'de' and n_chars > 500").first().text
    rows = [(i, german, None, None, "a.example.test", "example.test") for i in range(40)]
    rows += [(100, "", None, None, "a.example.test", "example.test"), (101, None, "fr-CA", None, None, None), (102, "123", "es", "es", None, None),
             (103, german, "fr", None, None, None), (104, "xqzj" * 100, None, None, None, None), (105, "", None, None, "new.example.test", "example.test")]
    got = {r.id: r for r in li.identify(spark.createDataFrame(rows, COLUMNS), model).collect()}
    assert [got[i].language for i in (0, 100, 101, 102, 103, 104, 105)] == ["de", "de", "fr", "es", "de", "und", "de"]
    assert all(0 < r.probability <= 1 for r in got.values())


def test_odd_tables(spark, docs, model):
    twice = docs.limit(5).unionByName(docs.limit(5)).withColumn("evidence", F.lit(1))
    assert li.identify(li.document_evidence(twice), model).count() == 10
    assert li.identify(li.document_evidence(docs.limit(0)), model).count() == 0
    nothing = li.fit(docs.limit(0))
    assert {r.language for r in li.identify(li.document_evidence(docs.limit(3)), nothing).collect()} == {"und"}
