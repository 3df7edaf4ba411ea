"""SimHash groups against a direct computation. All texts and fingerprints are made up for the tests."""

import random

import pytest
import xxhash

from playlake.llm import simhash


def reference_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in " \t\n\x0b\x0c\r" else c
                                for c in text or "").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "One two", "a b c d e", "ÄÖ x\x0by  Z q r s", "a b c " * 50])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == reference_fingerprint(text)


def test_links_connect_close_fingerprints(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                at ^= 1 << b
    prints = sorted(prints)
    rng.shuffle(prints)
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    found = {r.node: r.component for r in
             simhash.connected_components(simhash.close_links(nodes, 3)).collect()}
    assert {i: found.get(i, i) for i in range(len(prints))} == {i: root(i) for i in range(len(prints))}
    assert len(set(found.values())) > 5


def test_groups_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (7, "", 4), (8, "  \n", 5), (11, "something else entirely here", 6),
            (5, text, 1), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 7), (7, 7), (8, 7), (11, 11), (None, 3)}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
