"""Byte-pair encoding against the tokenizer library. All texts are made up for the tests."""

import os

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import byte_bpe

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
OURS = byte_bpe.ByteEncoder(RANKS)
THEIRS = tiktoken.Encoding(
    "test", special_tokens={}, mergeable_ranks=OURS.ranks,
    pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def same(texts):
    got = OURS.encode(texts)
    assert got == [THEIRS.encode_ordinary(t or "") for t in texts]
    assert [OURS.decode(ids) for ids in got] == [(t or "").encode() for t in texts]


def test_odd_texts():
    same([None, "", " ", "   a  b \n\n c\x1cd\x85", "it's we'll", "a" * 5000, "ab" * 3000, "é" * 700, "漢字" * 300, "🇩🇪👩‍👩‍👧", "<|endoftext|>",
          "thethethethe" * 40, "\x00", "1234567890" * 60, " " * 2000 + "x"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("'sterlvmda !.\n9éß "), st.characters(exclude_categories=["Cs", "Cn", "Co"])))))
def test_any_text(texts):
    same(texts)


def test_latin_characters_split_alike():
    text = "".join(f"{chr(a)}{chr(b)}" for a in range(256) for b in (97, 48, 33, 32, a))
    same([text, *(chr(a) + "a1! " + chr(a) for a in range(256))])


def test_long_pieces_merge_alike():
    for piece in (b"hahahahathere" * 9, b"aaaaaaaaaaaaaaa", "éèéèéaé".encode() * 20):
        assert OURS.merge_long(piece) == OURS.merge_rows([piece, b"zzzz"])[0]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_documents(scale):
    same(pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet")).column("text").to_pylist())


def test_rows(spark):
    docs = spark.createDataFrame([(1, "two words", 5), (1, "two words", 5), (None, None, 6), (2, "", 7)],
                                 "doc_id long, text string, ids long")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in got), key=str) == sorted([(1, b"two words")] * 2 + [(None, b""), (2, b"")], key=str)
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0
