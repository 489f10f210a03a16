"""Stages of the corpus pipeline on documents, labels and a benchmark made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, quality string, N_Words int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 plain documents, every fourth of them bad, and a few planted cases."""
    r = random.Random(6)
    words = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    passage, item = words(60), words(30)
    texts = {i: "again ### " * 20 if i % 8 == 0 else words(30).upper() if i % 4 == 0 else words(40) for i in range(400)}
    texts |= {
        501: (copied := words(50)), 502: copied, 503: copied + " more",
        511: f"{words(30)} {passage} {words(30)}", 512: f"{words(30)} {passage} {words(31)}",
        521: f"{words(20)} {item} {words(20)}",
    }
    rows = [(i, t, "en", "ab"[i % 2], len(t), "own", 7) for i, t in texts.items()] + [(None, texts[1] + " " + words(40), "en", None, 1, "own", 7)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_bad_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.keep_good(spark, docs, folder)
    assert left.columns == docs.columns and left.where("quality <> 'own' OR N_Words <> 7").count() == 0
    ids = {r.doc_id for r in left.collect()}
    assert not {i for i in range(300, 400) if i % 4 == 0} & ids and {i for i in range(300, 400) if i % 4} <= ids


def test_repeated_passages_are_cut(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 505 OR doc_id IS NULL OR doc_id = 1")
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    size = {id: len(r.text.split()) for id, r in left.items()}
    assert size == {None: 80, 511: 120, 512: 61, 521: 70}  # the missing id comes first, so document 1 repeats it
    assert all(r.n_chars in (len(r.text), 1) and (r.quality, r.N_Words) == ("own", 7) for r in left.values())
    bare = corpus_pipeline.cut_repeated_passages(spark, docs.select("doc_id", "text"), folder)
    assert bare.columns == ["doc_id", "text"] and bare.count() == 4


def test_all_stages(spark, folder):
    mix = corpus_pipeline.run(spark, folder).collect()
    read = {r.doc_id for r in mix}
    assert [r.position for r in mix] == sorted(r.position for r in mix)
    assert 501 in read and not {502, 503, 521} & read and {511, 512} <= read
    assert len([i for i in range(400) if i % 4 and i not in read]) < 40 and not {i for i in range(400) if i % 4 == 0} & read
