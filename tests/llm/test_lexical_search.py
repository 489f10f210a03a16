"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import lexical_search
from pitwall.llm.lexical_search import search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, top):
    counted = [(id, Counter(words(text))) for id, text in docs if words(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(word for _, c in counted for word in c)
    out = []
    for item, text in items:
        scores = []
        for id, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if w in c)
            if score > 0:
                scores.append((-score, -math.inf if id is None else id, id))
        out += [(item, rank, id, -score) for rank, (score, _, id) in enumerate(sorted(scores, key=lambda s: s[:2])[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [lexical_search.BLOCK, 40])
def test_best_documents_equal_plain_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "CELLS", 200)
    r = random.Random(3)
    text = lambda n: " ".join(r.choices(["the", "Of", "ä", "x1", "new-york", *map(str, range(60))], k=n))
    docs = [(i, text(r.choice([1, 5, 20, 20, 20, 90]))) for i in range(150)]
    docs += [(i + 200, t) for i, t in docs[:40]] + [(None, docs[3][1]), (400, None), (401, ""), (402, "--"), (403, text(5000))]
    items = [(i, text(r.randint(1, 25))) for i in range(12)] + [(90, "the the the of"), (91, None), (92, "?"), (93, "unheard"), (None, "x1 ä")]
    rows = [(*d, "a", 1, 2) for d in docs]
    got = search(spark.createDataFrame(rows, "doc_id long, text string, item string, n long, number long").repartition(3),
                 spark.createDataFrame(items + items[:1], "item_id long, text string"), top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, 7)


def test_empty_tables_find_nothing(spark):
    docs, items = (spark.createDataFrame([(1, "some words")], f"{id} long, text string") for id in ("doc_id", "item_id"))
    assert search(docs.where("false"), items).collect() == [] == search(docs, items.where("false")).collect()
