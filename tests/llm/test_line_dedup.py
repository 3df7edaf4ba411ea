"""Line de-duplication against a direct computation. All texts are made up for the tests."""

import random
from collections import defaultdict

from playlake.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def expected(rows, min_chars, min_documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_match_direct_computation(spark):
    rng = random.Random(3)
    pool = ["alpha beta", "ALPHA beta ", "\tgamma delta", "gamma delta ", "été longue ligne", "x", "", "  ", "Gamma Delta\r"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(40)] + [(90, None), (91, ""), (92, "\n")]
    docs = spark.createDataFrame([(i, t, "s", 1, i) for i, t in rows], "doc_id long, text string, line string, n_chars long, position long")
    got = drop_repeated_lines(docs, min_chars=8, min_documents=5)
    assert got.columns == docs.columns + ["n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()} == expected(rows, 8, 5)


def test_rows_without_id_or_repeated(spark):
    line = "a line that is long enough to count as one of the long ones"
    docs = spark.createDataFrame([(i, line) for i in [1, 2, 3, 4, 5, 5]] + [(None, line)], "doc_id long, text string")
    got = drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, ""), (2, ""), (3, ""), (4, ""), (5, line), (5, line)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
