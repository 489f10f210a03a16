"""Corpus operations over the stored tables; each function takes (spark, sf_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.collocations import collocations
from pitwall.llm.contamination import find_leaks
from pitwall.llm.embeddings import link_embeddings
from pitwall.llm.jaccard import jaccard_groups
from pitwall.llm.lexical_search import search
from pitwall.llm.licences import scan_licences
from pitwall.llm.mixing import mix_sources, rotating_weights
from pitwall.llm.packing import load_vocabulary, pack
from pitwall.llm.page_text import extract_text, learn_layouts
from pitwall.llm.quality import learn_quality, score_quality
from pitwall.llm.repeated_passages import remove_repeated_passages
from pitwall.llm.token_counts import count_tokens, load_pieces
from pitwall.llm.toxicity import learn_toxicity, score_toxicity


def licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences each document names, where, and how well the best notice is covered."""
    found = scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named, all_labels = F.col("phrases.label"), F.concat("phrases.label", "notices.label")
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        text(named).alias("base_labels"), text(all_labels).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"), "notices",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix = mix_sources(docs, rotating_weights(docs, "source"))
    first = F.get("positions", F.lit(0))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(first.asc_nulls_last(), "doc_id")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier run of 20 words, and a digest of what is left."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spaced = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths of the ids."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings have near duplicates, and which one of each group stays."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of each document under a public vocabulary of 32,000 pieces."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_pieces())


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text", "lang", "source"), learn_quality(docs, labels))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), learn_layouts())
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, benchmark)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens, with a checksum of its tokens."""
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
