"""Phrases whose words stand together more often than chance has it, for each language.

Phrases are counted in stripes: each prefix keys a counter of the words that
follow it. Tasks count stripes of their own texts, and stripes of one prefix are
merged element by element. Prefixes grow a word at a time, and only phrases
whose beginning and end are frequent enough are counted, so rare word sequences
never leave their task. The stripes give everything else: how often a phrase
continues, how often each of its parts stands anywhere, and the most frequent
longer phrase around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import words
from pitwall.llm.key_filter import key_filter, passes
from pitwall.llm.stored import stored

#: Characters that end a piece of text; no phrase crosses them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Text whose stripes one task merges.
PART_BYTES = 24 << 20
#: Words whose stripes are counted together before they are sent.
FLUSH = 1 << 20

_WORD = words.byte_table([*BREAKS, *b" \t"])
_BREAK = ~words.byte_table(BREAKS)
STRIPES = "part long, prefix long, words binary, counts binary"
MERGED = "key long, prefix long, word long, count long"


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each language that occur `least` times or more.

    Words are split at blanks and tabs, and only A-Z are lower-cased. A phrase
    with frequency a is cut in two parts of frequencies l and r wherever that
    scores lowest; its score is a * a / (l * r) in millionths, rounded down. It is
    dropped if a longer phrase that is frequent enough holds it and has
    `absorbed` percent of its frequency.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    Texts that are null or empty have no words; a missing language is `und`.
    Repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].cast("string").alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("seed"), "text")
    found = stored(_vocabulary(texts), "vocabulary")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    frequent = found.where(F.col("count") >= least)
    phrases = frequent.select("lang", "key", F.array("key").alias("words"), "count")
    levels = [phrases]
    for width in range(1, longest):
        crowded = phrases.where(F.col("count") > F.lit(size // 8 // parts))
        merged = _merge(_count_stripes(texts, width, parts, key_filter(phrases), key_filter(crowded)), least)
        before = phrases.select("lang", F.col("key").alias("prefix"), "words")
        phrases = stored(merged.join(before, "prefix").select("lang", "key", F.concat("words", F.array("word")).alias("words"), "count"), "phrases")
        levels.append(phrases)
    counted = levels[0].unionByName(levels[1]) if longest > 1 else levels[0]
    for level in levels[2:]:
        counted = counted.unionByName(level)
    best = _best(_score(counted, absorbed), top)
    spelt = _spell(best, frequent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = found.groupBy("lang").agg(F.sum("count").alias("n"))
    ranked = spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _keys(chunk: pa.RecordBatch) -> tuple[words.Words, np.ndarray]:
    """The words of some texts and their keys, which differ by language."""
    found = words.split(chunk["text"], _WORD, lower=True)
    return found, words.mix(found.hash ^ np.repeat(chunk["seed"].to_numpy().view(np.uint64), found.counts))


def _extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return words.mix(words.mix(prefix) + word)


def _vocabulary(texts: DataFrame) -> DataFrame:
    """All words of each language: lang, word, key, count. This is the stripe of the empty prefix."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, size=FLUSH * 4):
            found, keys = _keys(chunk)
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            row = pa.array(np.searchsorted(found.first, first, side="right") - 1)
            yield pa.RecordBatch.from_arrays([chunk["lang"].take(row), found.texts(first), pa.array(keys[first].view(np.int64)), pa.array(counts)], ["lang", "word", "key", "count"])

    counted = texts.mapInArrow(count, "lang string, word string, key long, count long")
    return counted.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("count").alias("count"))


def _count_stripes(texts: DataFrame, width: int, parts: int, frequent: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Stripes of prefixes of `width` words, one row for each prefix and batch of text.

    Entries whose first or last `width` words are not in `frequent` are left out.
    All entries of a prefix go to one part, except those of `crowded` prefixes,
    which are spread by the next word.
    """
    known = texts.sparkSession.sparkContext.broadcast((frequent, crowded))

    def entries(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found, keys = _keys(chunk)
        piece = np.cumsum(_BREAK[found.data])[found.start] + found.owner()
        phrase = keys
        for i in range(1, width):
            phrase = _extend(phrase[:-1], keys[i:])
        inside = np.flatnonzero(piece[:-width] == piece[width:])
        usual = passes(known.value[0], phrase)
        inside = inside[usual[inside] & usual[inside + 1]]
        return phrase[inside], keys[inside + width]

    def stripes(prefix: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
        _, first, counts = np.unique(_extend(prefix, word), return_index=True, return_counts=True)
        prefix, word = prefix[first], word[first]
        part = np.where(passes(known.value[1], prefix), _extend(prefix, word), prefix) % np.uint64(parts)
        order = np.lexsort((prefix, part))
        part, prefix, word, counts = part[order], prefix[order], word[order], counts[order].astype(np.uint32)
        begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (prefix[1:] != prefix[:-1]))[: len(part)])
        ends = np.append(begins, len(part)).astype(np.int32)
        binary = lambda values: pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends * np.int32(values.itemsize)), pa.py_buffer(values)])
        return pa.RecordBatch.from_arrays([pa.array(part[begins].view(np.int64)), pa.array(prefix[begins].view(np.int64)), binary(word), binary(counts)], ["part", "prefix", "words", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for chunk in words.chunks(batches):
            kept.append(entries(chunk))
            size += len(kept[-1][0])
            if size >= FLUSH:
                yield stripes(*(np.concatenate(x) for x in zip(*kept)))
                kept, size = [], 0
        if size:
            yield stripes(*(np.concatenate(x) for x in zip(*kept)))

    return texts.select("seed", "text").mapInArrow(count, STRIPES)


def _merge(stripes: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each prefix; one row for each entry with a count of `least` or more."""

    def merge(rows: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)
        word, counts = whole("words", np.uint64), whole("counts", np.uint32)
        sizes = np.concatenate([np.diff(np.frombuffer(c.buffers()[1], dtype=np.int32)[c.offset : c.offset + len(c) + 1]) for c in rows["words"].chunks]) // 8
        prefix = np.repeat(rows["prefix"].to_numpy().view(np.uint64), sizes)
        keys = _extend(prefix, word)
        order = np.argsort(keys)
        begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(order)])
        totals = np.add.reduceat(counts[order].astype(np.int64), begins)
        at = order[begins[totals >= least]]
        return pa.table([keys[at].view(np.int64), prefix[at].view(np.int64), word[at].view(np.int64), totals[totals >= least]], ["key", "prefix", "word", "count"])

    return stripes.groupBy("part").applyInArrow(merge, MERGED)


def _score(counted: DataFrame, absorbed: int) -> DataFrame:
    """Phrases of two words or more that no longer phrase absorbs, with the parts of their lowest-scoring cut."""
    phrases = counted.where(F.size("words") > 1).select("lang", "words", F.col("count").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))})
    part = lambda side, name: counted.select(F.col("words").alias(side), F.col("count").alias(name))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    exact = "cast(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(15, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))) as long)"
    lowest = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    inner = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    around = inner.groupBy(F.slice("words", F.col("start"), F.col("size")).alias("words")).agg(F.max("a").alias("longer"))
    kept = lowest.join(around, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed, F.lit(True)))
    return kept.select("lang", "words", "a", "lowest.score", "lowest.l", "lowest.r")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The `top` phrases of each language, and those that tie with the last of them."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= top).drop("place")


def _spell(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Phrases as text, their words joined by blanks."""
    each = phrases.select("*", F.posexplode("words").alias("at", "key")).join(vocabulary.select("key", "word"), "key")
    spelt = each.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    return spelt.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "l", "r", "score")
