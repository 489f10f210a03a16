"""Corpus operations on small made-up rows, against plain restatements of what they compute."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import page_text
from pitwall.llm.contamination import find_leaks
from pitwall.llm.embeddings import link_embeddings
from pitwall.llm.jaccard import jaccard_groups
from pitwall.llm.licences import scan_licences
from pitwall.llm.mixing import in_training_order, mix_sources, rotating_weights
from pitwall.llm.quality import learn_quality, score_quality
from pitwall.llm.repeated_passages import remove_repeated_passages
from pitwall.llm.token_counts import Counter, count_tokens
from pitwall.llm.toxicity import learn_toxicity, score_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, home string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies and shared passages; null, empty, long and short ones."""
    r = random.Random(5)
    text = lambda n: " ".join(r.choice(("", "Ü")) + "".join(r.choices("abcdeé", k=r.randint(1, 4))) for _ in range(n))
    passage, texts = text(45), [text(r.randint(1, 120)) for _ in range(60)]
    texts += texts[:8] + [f"{t} {passage}\n{text(9)}" for t in texts[8:20]] + [t.replace(" ", "\t ", 3) + " new" for t in texts[20:30]]
    texts += [None, "", " \n", "word", "same same " * 40, text(30_000), "MIT License, and the Apache  license. GNU General Public License"]
    return [(i, t, "en", (None, "a", "b", "c")[i % 4], None, 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def test_repeated_passages_go(docs, rows):
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    seen = set()
    for id, text, *_ in rows:
        words = SPACED.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        assert (got[id].n_words, got[id].n_removed, SPACED.findall(got[id].text or "")) == (len(words), sum(gone), kept)
        assert got[id].home == "x" and (got[id].text == text or any(gone))


def test_equal_rows_are_parts_of_one_document(spark):
    text = " ".join(map(str, range(30)))
    got = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 30), (1, 30)]


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_copies_are_grouped(docs, rows, size, percent):
    sets = {}
    for id, text, *_ in rows:
        words = SPACED.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {id: id for id in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, size=size, percent=percent).collect()}
    assert got == {id: (len(s), group[id]) for id, s in sets.items()}


def test_licences(docs, rows):
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert len(got) == len(rows)
    assert [(p.label, p.first_word) for p in got[len(rows) - 1].phrases] == [("mit", 0), ("apache", 4), ("gpl", 7)]
    assert all(not r.phrases for id, r in got.items() if id < len(rows) - 1)


def test_mix_meets_its_targets(docs, rows):
    mix = mix_sources(docs, rotating_weights(docs, "source")).cache()
    got = {r.doc_id: r for r in mix.collect()}
    by_source = {}
    for r in got.values():
        assert r.size == len(SPACED.findall(r.text or "")) and 0 <= r.taken <= 3 * r.size
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in got.values())
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(total)
    for rs in by_source.values():
        assert sum(r.taken for r in rs) == int(rs[0].target) <= 3 * rs[0].source_size
    order = [r.position for r in in_training_order(mix).collect()]
    assert order == sorted(order) and 0 <= order[0] <= order[-1] < 1


def test_weights_can_change_over_the_run(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "source string, weights array<double>")
    for r in in_training_order(mix_sources(docs, weights)).collect():
        assert (r.position < 0.5) == (r.source == "a")


def test_leaks_are_found(spark, docs, rows):
    items = [(1, " ".join(rows[40][1].split()[:30]).upper()), (2, None), (3, "word"), (4, "not in any of these texts at all")]
    leaks = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    assert len(rows[40][1].split()) >= 5
    assert {(r.doc_id, r.item_id) for r in leaks} == {(40, 1)} | {(id, 3) for id, text, *_ in rows if "word" in plain(text)}


def test_short_texts_and_items_are_compared(spark):
    # Made-up texts: an item cut short, and items of a few words or without spaces.
    item = " ".join(f"w{i}" for i in range(40))
    items = [(1, item), (2, "Red green"), (3, "光合作用是什么？"), (4, "東京"), (5, "red green"), (6, " ".join(f"w{i}" for i in range(60)))]
    texts = [(1, item.rsplit(" ", 1)[0]), (2, "A red, green and red green one"), (3, "问题：光合作用是什么。"), (4, "私は東京に住む"), (5, "greenred green京東"), (6, " ".join(item.split()[:30])), (7, None)]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(1, 1, 0, 39), (2, 2, 1, 2), (2, 5, 1, 2), (3, 3, 2, 7), (4, 4, 2, 2)}


def test_no_item_at_the_least_similarity_is_missed(spark):
    # Made-up items of 36 runs of five words; each text shares 32 of 40 with one.
    items = [(i, " ".join(f"{i}w{j}" for j in range(40))) for i in range(600)]
    texts = [(i, item.rsplit(" ", 4)[0] + f" x{i} y{i} z{i} end{i}") for i, item in items]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(600)]


def test_tokens_on_the_likeliest_path():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.6, "ab": -3.0, "bab": -4.0, "▁ab": -5.0}

    def best(word):
        if not word:
            return 0.0, 0
        unknown = best(word[1:])
        size = len(word[0].encode())
        paths = [(unknown[0] + size * (-15.0), -(unknown[1] + size))]
        paths += [(pieces[word[:n]] + best(word[n:])[0], -1 - best(word[n:])[1]) for n in range(1, len(word) + 1) if word[:n] in pieces]
        score, n = max((round(s, 6), n) for s, n in paths)
        return score, -n

    words = ["▁" + w for w in ("a", "ab", "abab", "ababa", "bé", "b", "babab")]
    assert Counter(pieces).count(words) == {w: best(w)[1] for w in words}


def test_token_rows(docs, rows):
    got = {r.doc_id: r for r in count_tokens(docs, {"▁": -1.0, "a": -1.0}).collect()}
    assert len(got) == len(rows) and got[90 if rows[90][1] is None else next(i for i, r in enumerate(rows) if r[1] is None)].n_tokens == 0
    assert all(r.n_tokens >= r.n_words for r in got.values())


def test_embeddings(spark):
    r = np.random.default_rng(1)
    base = r.standard_normal((200, 16))
    vectors = np.vstack([base, base[:30] + 0.05 * r.standard_normal((30, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0])]
    got = {x.vec_id: x for x in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert got[200].component_id == 0 and got[230].component_id == 0 and not got[200].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_toxic_words_are_learnt(spark):
    # Made-up texts and labels: "vile" marks the toxic ones.
    r = random.Random(2)
    texts = [(i, " ".join(r.choices("one two three four five six".split(), k=12)) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    weights = learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    got = {x.doc_id: x.score for x in score_toxicity(docs, weights).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in texts if i >= 600) and 0 <= got[900] < 0.5


def test_quality_is_learnt(spark):
    # Made-up texts and labels: shouted, repeated and symbol-ridden ones are bad.
    r = random.Random(3)
    good = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(i, good() if i % 3 else (good().upper(), "again " * 30, good().replace(" ", "### "))[i // 3 % 3], "en", "s", int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (700, None, None, None, None)], "doc_id long, text string, lang string, source string, quality int")
    model = learn_quality(docs, docs.where("doc_id < 300").select("doc_id", "quality"))
    got = {x.doc_id: x.quality for x in score_quality(docs, model).collect()}
    assert len(got) == 601 and np.mean([(got[i] >= 0.5) == bool(y) for i, *_, y in rows[300:]]) > 0.97


def test_pages(spark):
    model = page_text.learn_layouts(300)
    html = "<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>First<br>part <b>of\n it.<p>Second, with more to say.</article><div class='comments'><p>Nice one, thank you.</p></div><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<script>var a='<p>';")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages, model).collect()}
    assert got == {1: "A & B\nFirst part of it.\nSecond, with more to say.", 2: "", 3: "", 4: ""}


def test_pages_go_on_after_unclosed_elements():
    texts = lambda html: [text for _, text in page_text.read_page(html).texts]
    for tag in ("button", "select", "object", "svg", "math", "canvas", "audio", "video"):
        assert texts(f"<{tag} id=a><p>One.</p><{tag}>no</{tag}><p>Two.") == ["One.", "Two."]
        assert texts(f"<{tag}>no<{tag}>no</{tag}>no</{tag}><p>One.") == ["One."]
    assert texts("<p>One.<script>var a = '<p>';<p>no") == ["One."]


def test_stages_decide_by_row(spark, tmp_path):
    # Made-up documents that share ids or have none.
    words = lambda a, n: " ".join(f"{a}{i}" for i in range(n))
    spark.createDataFrame([(1, words("leak", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(None, words("leak", 20)), (None, words("a", 9)), (7, words("leak", 25)), (7, words("b", 9)), (8, words("c", 9))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == [words(a, 9) for a in "abc"]


def test_one_of_near_copies_stays(spark):
    # Made-up documents: copies without ids, under one id, and under several.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(9)) for x in "abcd")
    rows = [(None, a), (None, a), (7, b), (7, b), (7, d), (9, c), (3, c), (5, c), (None, None), (None, "")]
    left = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(0, a), (7, b), (7, d), (3, c), (0, ""), (0, "")])


def test_embeddings_of_each_length_are_linked(spark):
    rows = [(i, [float(i == j) for j in range(8)]) for i in range(8)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, 4.1]), (13, [-1.0, 2.0])]
    got = {x.vec_id: (x.n_links, x.component_id) for x in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (0, i) for i in range(8)} | {10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeated_passages(none).count() == jaccard_groups(none).count() == scan_licences(none).count() == 0
    assert mix_sources(none, rotating_weights(none, "source")).count() == 0
    assert find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert link_embeddings(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0
    assert learn_quality(none, none.select("doc_id", F.lit(1).alias("quality"))) is None
