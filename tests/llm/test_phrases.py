"""Collocations against counts made in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pitwall.llm.collocations import collocations


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 2 * a >= frequent[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, longest):
    r = random.Random(longest)
    sentence = lambda: " ".join(r.choices(["a", "B", "c", "É", "new york", "x\ty z", "of"], weights=[9, 5, 3, 2, 2, 2, 6], k=r.randint(1, 12)))
    rows = [(r.choice(["en", "de", None]), r.choice([". ", "\n", " ! "]).join(sentence() for _ in range(8))) for _ in range(60)]
    rows += [("en", None), ("en", ""), (None, " .,"), ("fr", "word"), *[("es", "uno dos tres")] * 12]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, count long, word string")
    got = collocations(docs, longest=longest, least=4, top=15)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, longest, 4, 15)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
