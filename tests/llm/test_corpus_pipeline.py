"""The stages together, on a table with odd rows and on planted cases, which are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from playlake.llm import byte_bpe


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_all_stages(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    before = spark.read.parquet(f"{path}/documents.parquet")
    after = cp.run(spark, path)
    assert 0.5 * before.count() < after.count() < before.count()
    assert after.join(before, "doc_id", "left_anti").count() == 0


def test_each_decision_takes_effect(spark, tmp_path):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = source.where("n_chars between 1000 and 1500").limit(40).collect()
    leak, line = "an item of the benchmark that nobody should ever train on again", "this very line is repeated all over the place"
    rows = [(i, f"{r.text}\n{line}", r.lang, r.source, r.n_chars) for i, r in enumerate(docs)]
    rows += [(100, docs[3].text, "en", "s", 1), (101, f"{docs[5].text[300:900]} {leak}", "en", "s", 1), (102, "xqzj" * 90, None, "s", 1)]
    spark.createDataFrame(rows, source.schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    got = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(cp.run(spark, str(tmp_path)), ranks).collect()}
    assert not got.keys() & {100, 101, 102} and len(got) >= 38
    assert sum(line in text for text in got.values()) <= 1


def test_unlabelled_documents_stay(spark):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = source.where("n_chars between 500 and 3000").limit(200).withColumn("lang", F.lit(None).cast("string"))
    noise = spark.createDataFrame([(-1, "xqzj" * 90, None, "s", 1), (-2, "Всё это написано по-русски, и больше никем", None, "s", 1)], source.schema)
    kept = cp.keep_known_languages(spark, docs.unionByName(noise), "")
    assert kept.count() == docs.count() + 1 and kept.where("doc_id = -1").count() == 0
    assert cp.keep_known_languages(spark, docs.limit(1), "").count() == 1
    assert cp.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_callers_columns_stay(spark):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    docs = source.withColumns({"n_lines": F.lit("mine"), "n_dropped": F.lit("mine"), "language": F.lit("mine"), "fingerprint": F.lit("mine")})
    for stage in (cp.keep_known_languages, cp.drop_shared_lines, cp.keep_one_of_each_group):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.where("n_lines <> 'mine' or n_dropped <> 'mine' or language <> 'mine' or fingerprint <> 'mine'").count() == 0
