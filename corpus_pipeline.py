"""Turn the stored documents into a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. Rows are judged one by one: they may lack an id or share it, and columns
of their own come through unchanged, whatever their names. run() writes every stage's result to the session's shared folder, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.contamination import find_leaks
from pitwall.llm.jaccard import jaccard_groups
from pitwall.llm.mixing import in_training_order, mix_sources, rotating_weights
from pitwall.llm.quality import learn_quality, score_quality
from pitwall.llm.repeated_passages import remove_repeated_passages
from pitwall.llm.stored import stored

#: Column with the key of a row while a stage works on it.
ROW = "row_key"

#: Documents that Spark hands to Python at a time. Its own 10,000 would hold far more text than a task needs at once.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 500


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as the labels have it.

    Missing and empty texts are scored like all others, and equal rows get equal
    scores. Without labels to learn from, all stay.
    """
    _use_small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(_set_aside(docs, "quality"), learn_quality(docs, labels))
    return _put_back(scored.where("quality >= 0.5").drop("quality"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their runs of five words, keep the one with the smallest id; a missing id comes first.

    One of several equal rows stays. Texts without words, missing ones too, are
    no copies of each other, so all of them stay.
    """
    _use_small_batches(spark)
    rows = _keyed(docs)
    groups = jaccard_groups(rows, id=ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", ROW))[ROW].alias(ROW))
    return rows.join(stored(first.select(ROW), "kept"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of 20 words that stand earlier in the corpus; documents that lose all their words go.

    Texts that had no words, missing ones too, stay as they are. Of equal rows
    with 20 words or more, the later ones lose all. A column n_chars follows the
    texts that are cut.
    """
    _use_small_batches(spark)
    cut = remove_repeated_passages(_set_aside(docs, "n_words", "n_removed")).where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return _put_back(cut.drop("n_words", "n_removed"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, all equal rows alike; missing and empty texts contain none."""
    _use_small_batches(spark)
    rows = _keyed(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id=ROW)
    return rows.join(stored(leaks.select(ROW).distinct(), "leaks"), ROW, "left_anti").select(docs.columns)


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time that the training run reads a document, in order of its position in the run.

    Texts without words, missing ones too, are never read; equal rows are
    documents of their own. The columns that describe the mix replace columns of
    the same names.
    """
    return in_training_order(mix_sources(docs, rotating_weights(docs, "source")))


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size, which holds for all its later work; a smaller one stays."""
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename own columns whose names a stage needs."""
    return docs.withColumnsRenamed({c: f"own {c}" for c in docs.columns if c.lower() in names})


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo that, and restore the order of columns."""
    return rows.withColumnsRenamed({f"own {c}": c for c in docs.columns}).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of each row: their ids, if each has one of its own.

    Otherwise rows are numbered and stored, so that every reader sees the same
    numbers; that takes as much space as the documents do.
    """
    unfit = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if unfit.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
