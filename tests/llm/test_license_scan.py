"""Licence notices against a direct comparison with every notice. All texts are made up around published notices."""

import random
import re

from playlake.llm.license_scan import CONTAINMENT, NOTICES, find_notices


def shingles(words):
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected(text):
    """Licences of which some stretch as long as the notice and a few words holds enough of it."""
    out, own = set(), words(text)
    for name, notice in NOTICES:
        wanted = words(notice)
        for i in range(len(own)):
            if len(shingles(own[i:i + len(wanted)]) & shingles(wanted)) >= CONTAINMENT * len(shingles(wanted)):
                out.add(name)
    return out


def test_notices_are_found(spark):
    rng = random.Random(1)
    filler = ["license", "the", "under", "river", "stone", "version", "general", "all", "rights", "reserved", "mit"]
    docs = []
    for i in range(400):
        text = " ".join(rng.choices(filler, k=rng.randint(0, 70)))
        if i % 3:
            _, notice = rng.choice(NOTICES)
            notice = notice.split()
            for _ in range(rng.choice([0, 0, 1])):
                notice[rng.randrange(len(notice))] = "other"
            text += "\n" + " ".join(notice).upper() + ".\n" + " ".join(rng.choices(filler[3:5], k=rng.randint(0, 200)))
        docs.append((i, text, "x", 1))
    docs += [(900, None, "x", 1), (901, "", "x", 1), (902, "All rights", "x", 1), (None, "All rights reserved", "x", 1)]
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string, license string, half int")).collect()
    found = {(r.doc_id, r.license) for r in got}
    assert found == {(i, name) for i, text, *_ in docs for name in expected(text)}
    assert len({name for _, name in found}) == len({name for name, _ in NOTICES})


def test_empty(spark):
    docs = spark.createDataFrame([(1, "All rights reserved")], "doc_id long, text string")
    assert find_notices(docs.limit(0)).count() == 0
