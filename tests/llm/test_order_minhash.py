"""Order MinHash against a direct computation of its steps. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np

from playlake.llm import order_minhash as om


def direct(text):
    """The chosen positions of each sketch, by sorting everything."""
    hashes = om.kmers(text)
    seen, keys = Counter(), om.numbered(hashes)
    pairs = [(int(h), (seen.update([int(h)]), seen[int(h)])[1]) for h in hashes]
    assert len(set(pairs)) == len(set(keys.tolist()))
    return [sorted(sorted(range(len(keys)), key=lambda i: (int(keys[i]) >> 32) * int(f) % 2**32)[:om.PICKED]) for f in om._ORDERS]


def test_signature_matches_direct_choice(monkeypatch):
    rng = random.Random(2)
    for n in (1, 5, 8, 9, 40, 700):
        text = "".join(rng.choices("ab cé", k=n))
        hashes, value = om.kmers(text), np.zeros(om.SKETCHES, dtype=np.uint64)
        chosen = np.array(direct(text))
        for j in range(chosen.shape[1]):
            value = om._mixed(value * om._FACTORS + hashes[chosen[:, j]] + np.uint64(j))
        assert ((value >> np.uint64(48)).astype(">u2") == om.signature(text)).all()
        whole = om.signature(text)
        monkeypatch.setattr(om, "BLOCK", 1)
        assert (om.signature(text) == whole).all()
        monkeypatch.undo()


def test_order_matters():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    a, moved = " ".join(words), " ".join(words[150:] + words[:150])
    small = " ".join(words[:148] + words[150:])
    assert om.likeness(om.signature(a), om.signature(small)) > om.likeness(om.signature(a), om.signature(moved)) + 0.1
    assert om.likeness(om.signature(a), om.signature("".join(rng.choices("abcdefghij ", k=2000)))) < 0.1


def test_each_document_meets_the_next(spark):
    rng = random.Random(6)
    ids = rng.sample(range(1000), 60) + [10**12, 10**12 + 5]
    rows = [(i, "".join(rng.choices("ab cdé", k=rng.choice([0, 1, 3, 50])))) for i in ids] + [(-3, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bucket int")
    got = {r.doc_id: r for r in om.edited_fingerprints(docs).collect()}
    rows = sorted((i, t or "") for i, t in rows)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == om.signature(text).tobytes().hex()
        assert got[i].near_edited == om.likeness(om.signature(text), om.signature(edited))
        assert got[i].near_next == om.likeness(om.signature(text), om.signature(after))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(7, "same words here"), (7, "same words here"), (None, "x")], "doc_id long, text string")
    got = om.edited_fingerprints(docs).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 7, 7]
    assert om.edited_fingerprints(docs.limit(0)).count() == 0
    assert om.edited_fingerprints(docs.limit(1)).count() == 1
