"""Leaks don't depend on how many items are looked for at a time, and near ones are found."""

import random

import pytest

from pitwall.llm import contamination
from pitwall.llm.contamination import find_leaks


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


@pytest.fixture(scope="module")
def tables():
    """Items that share much of their wording, and documents with changed copies of them."""
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    frame = [word() for _ in range(20)]
    items = [[*frame, *(word() for _ in range(25))] for _ in range(12)] + [[word() for _ in range(n)] for n in (30, 45, 60) for _ in range(4)]
    texts = []
    for item in items:
        for changes in (0, 1, 2, 3):
            copy = list(item)
            for at in r.sample(range(len(copy)), changes):
                copy[at] = word()
            texts.append([*(word() for _ in range(r.randint(0, 30))), *copy, *(word() for _ in range(r.randint(0, 30)))])
    return [(i, " ".join(t)) for i, t in enumerate(texts)], [(i, " ".join(t)) for i, t in enumerate(items)]


def expected(docs, items):
    """All pairs with a window of the item's length whose weighted similarity is 0.8 or more."""
    counts = {}
    for _, text in items:
        for s in shingles(text.split()):
            counts[s] = counts.get(s, 0) + 1
    weight = lambda those: sum(1 / counts.get(s, 1) for s in those)
    found = set()
    for item, wording in items:
        own = set(shingles(wording.split()))
        for id, text in docs:
            runs = shingles(text.split())
            for i in range(len(runs) - len(own) + 1):
                window = set(runs[i : i + len(own)])
                if window & own and weight(window & own) >= 0.8 * weight(window | own) - 1e-9:
                    found.add((id, item))
                    break
    return found


def test_leaks_are_the_same_in_blocks_of_any_size(spark, monkeypatch, tables):
    docs, items = tables
    found = {}
    for block in (contamination.BLOCK, 5, 1):
        monkeypatch.setattr(contamination, "BLOCK", block)
        rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[::-1] if block == 5 else items, "item_id long, text string")).collect()
        found[block] = {(r.doc_id, r.item_id, round(r.similarity, 6)) for r in rows}
    assert found[contamination.BLOCK] == found[5] == next(iter(found.values()))
    exact = expected(docs, items)
    assert {(d, i) for d, i, _ in found[5]} == exact and len(exact) > 30
