"""Transducer token counts against the tokenizer library. All texts are made up for the tests."""

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlake.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as file:
        return token_counts.WordTransducer(file.read()), Tokenizer.from_file(PATH)


def same(pair, texts):
    transducer, tokenizer = pair
    expected = [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert token_counts.count_tokens(texts, transducer).tolist() == expected


def test_odd_texts(pair):
    same(pair, [None, "", " ", "it's they're we'll I'd '' 's!'s ''ll x'r 'lx l'l", "<|endoftext|>a<|startoftext|><|endoftext",
                "ΑΣ ΟΔΟΣ İstanbul ǅ ﬁ é a\x1cb\x85c d", "a" * 3000, "!" * 999, "1234 ½ ٣", "aaaa aaa aaaaa hahahahaha",
                "👩‍👩‍👧 🇩🇪 漢字かな交じり文", "\x00\x01", "hello<|endoftext|>́x", "word " * 5000])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("'sterlvmda !.<|>\n9éß"), st.characters(exclude_categories=["Cs", "Cn", "Co"])))))
def test_any_text(texts):
    global _pair
    if "_pair" not in globals():
        with open(PATH, encoding="utf-8") as file:
            _pair = token_counts.WordTransducer(file.read()), Tokenizer.from_file(PATH)
    same(_pair, texts)


def test_documents(pair):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    same(pair, pq.read_table(path).column("text").to_pylist())


def test_rows(spark):
    docs = spark.createDataFrame([(1, "two words", 5), (1, "two words", 5), (None, None, 6), (2, "é", 7)],
                                 "doc_id long, text string, n_tokens long")
    got = token_counts.with_token_counts(docs, PATH)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 9, 2), (1, 9, 2), (None, 0, 0), (2, 2, 1)], key=str)
    assert token_counts.with_token_counts(docs.limit(0), PATH).count() == 0
