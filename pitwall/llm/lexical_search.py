"""Rank documents by the words that they share with search items, through an index layered by document length.

A word's weight in a document depends on how often it stands there and on the
document's length class, the whole number m. The index groups documents of equal
m into strata. Within a stratum the impact of a word is worked out once for each
frequency. The highest impacts bound what a stratum can score, so tasks visit
promising strata first and skip, for each item, those that can't reach its best
documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import words
from pitwall.llm.key_filter import key_filter, passes
from pitwall.llm.rows import NO_ID
from pitwall.llm.stored import stored

#: Percent of the length class that follows a document's length; the rest is the same for all.
SLOPE = 75
#: Index that one task reads.
PART_BYTES = 8 << 20
#: Item words that are sent to the tasks at a time, and that a task weighs at a time.
BLOCK = 1 << 17
#: Cells of the table of documents and words that a task fills at a time.
CELLS = 1 << 21
#: Sums of whole numbers up to this one are exact in double precision.
EXACT = 2.0**53

POSTINGS = "id long, n long, words binary, counts binary"


def search(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """The `top` documents of each item with a score above 0: item, rank, id, score.

    Words are runs of ASCII letters, digits and characters beyond ASCII; only A-Z
    are lower-cased. A word of an item that stands in df of N documents weighs
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and adds
    w * (1000000000 * tf div (1000 * tf + 8 * m)) each time the item has it. The
    length class m is 25 + 75 * n * N div L for n words of L in all documents.

    Equal scores rank by id, a missing id first. Null and empty texts have no
    words: such documents are never found and don't count in N, and such items
    find nothing. Equal item rows count once; rows of one item id with different
    texts are ranked apart. Other columns are ignored.
    """
    wanted = items.select(items[item].alias("item"), items[item_text].cast("string").alias("text")).distinct()
    wanted = stored(wanted.withColumn("number", F.monotonically_increasing_id()), "search-items")
    asked = stored(_item_words(wanted), "item-words")
    postings = stored(_postings(docs, id, text, key_filter(asked)), "postings")
    totals = postings.agg(F.count(F.when(F.col("n") > 0, 1)).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L")).first()
    if not totals["L"]:
        index = postings
    else:
        index = _strata(postings, totals["N"], totals["L"])
    weight = F.floor(1000 * F.log((2.0 * F.lit(totals["N"]) + 2) / (2 * F.col("df") + 1)))
    weighed = stored(asked.join(_document_counts(postings), "key").withColumn("weight", weight), "weighed")

    blocks = weighed.count() // BLOCK + 1
    found = None
    for block in range(blocks):
        part = weighed.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "key", "count", "weight")
        best = _visit(index, part.toArrow(), top)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    own = F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema[id].dataType)
    return ranked.join(wanted.select("number", "item"), "number").select(F.col("item").alias(item), "rank", own.alias(id), "score")


def _item_words(items: DataFrame) -> DataFrame:
    """How often each item has each of its words: number, key, count."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            row, key, counts = _counted(words.split(chunk["text"], words.PLAIN, lower=True))
            yield pa.RecordBatch.from_arrays([chunk["number"].take(pa.array(row)), pa.array(key.view(np.int64)), pa.array(counts)], ["number", "key", "count"])

    return items.select("number", "text").mapInArrow(count, "number long, key long, count long")


def _counted(found: words.Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of a text, key and count of each distinct word in it, in order of the texts."""
    owner, keys = found.owner(), found.hash
    if keep is not None:
        owner, keys = owner[keep], keys[keep]
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)])
    return owner[begins], keys[begins], np.diff(begins, append=len(keys))


def _postings(docs: DataFrame, id: str, text: str, asked: np.ndarray) -> DataFrame:
    """For each document its length, and keys and counts of those of its words that some item may have."""
    known = docs.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            found = words.split(chunk["text"], words.PLAIN, lower=True)
            row, key, counts = _counted(found, passes(known.value, found.hash))
            ends = np.searchsorted(row, np.arange(len(chunk) + 1)).astype(np.int32)
            binary = lambda values: pa.Array.from_buffers(pa.binary(), len(chunk), [None, pa.py_buffer(ends * np.int32(values.itemsize)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(found.counts), binary(key), binary(counts.astype(np.uint32))], ["id", "n", "words", "counts"])

    rows = docs.select(F.coalesce(docs[id].cast("long"), F.lit(NO_ID)).alias("id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(count, POSTINGS)


def _values(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Numbers packed in a binary column, and how many each row has."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind), sizes.astype(np.int64)


def _document_counts(postings: DataFrame) -> DataFrame:
    """In how many documents each word stands: key, df."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(_values(batch["words"], np.int64)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "df"])

    return postings.select("words").mapInArrow(count, "key long, df long").groupBy("key").agg(F.sum("df").alias("df"))


def _strata(postings: DataFrame, documents: int, length: int) -> DataFrame:
    """The index: postings with their length class m, documents of one class side by side. Large classes span several files."""
    m = F.expr(f"{100 - SLOPE} + {SLOPE} * n * {documents}L div {length}L")
    filled = postings.where(F.octet_length("words") > 0).withColumn("m", m)
    size = filled.agg(F.sum(F.octet_length("words") + F.octet_length("counts"))).first()[0] or 0
    return stored(filled.repartitionByRange(size // PART_BYTES + 1, "m", "id").sortWithinPartitions("m", "id"), "strata")


class _Best:
    """The best documents so far for each item: score down, then id up."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.least = top, np.ones(items)
        self.item, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, item: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        item, id, score = (np.concatenate(x) for x in ((self.item, item), (self.id, id), (self.score, score.astype(np.int64))))
        order = np.lexsort((id, -score, item))
        item, id, score = item[order], id[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.top - 1
        self.least[item[last]] = score[last]
        self.item, self.id, self.score = (x[place < self.top] for x in (item, id, score))


def _visit(index: DataFrame, asked: pa.Table, top: int) -> DataFrame:
    """The `top` documents of each item among those that a task reads: number, id, score."""
    vocabulary, word = np.unique(asked["key"].to_numpy(), return_inverse=True)
    weight = np.zeros(len(vocabulary))
    weight[word] = asked["weight"].to_numpy()
    numbers, item = np.unique(asked["number"].to_numpy(), return_inverse=True)
    known = index.sparkSession.sparkContext.broadcast((vocabulary, weight, numbers, word, item, asked["count"].to_numpy().astype(np.float64)))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, numbers, word, item, count = known.value
        best = _Best(len(numbers), top)
        for batch in _gathered(batches):
            keys, sizes = _values(batch["words"], np.int64)
            tf = _values(batch["counts"], np.uint32)[0].astype(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
            asked = vocabulary[at] == keys
            doc, at, tf = np.repeat(np.arange(len(sizes)), sizes)[asked], at[asked], tf[asked]
            ids, m = batch["id"].to_numpy(), batch["m"].to_numpy()
            strata = []
            begins = np.flatnonzero(np.append(True, np.diff(m) != 0))
            for a, b in zip(begins, np.append(begins[1:], len(m))):
                p, q = np.searchsorted(doc, [a, b])
                if p == q:
                    continue
                levels, level = np.unique(tf[p:q], return_inverse=True)
                impact = (1_000_000_000 * levels // (1000 * levels + 8 * m[a])).astype(np.float64)
                present, column = np.unique(at[p:q], return_inverse=True)
                most = np.zeros(len(present), dtype=np.int64)
                np.maximum.at(most, column, level)
                row = np.searchsorted(present, word)
                used = np.flatnonzero(present[np.minimum(row, len(present) - 1)] == word)
                bound = np.bincount(item[used], count[used] * (weight[present] * impact[most])[row[used]], len(numbers))
                strata.append((bound, a, b, doc[p:q], column, (weight[at[p:q]] * impact[level]), present, row[used], used))
            for bound, a, b, docs, column, value, present, row, used in sorted(strata, key=lambda s: -s[0].sum()):
                step = max(1, CELLS // (len(present) + len(numbers)))
                for first in range(a, b, step):
                    open = np.flatnonzero((bound >= best.least) & (bound > 0))
                    if not len(open):
                        break
                    whole = np.float64 if bound.max() < EXACT else np.int64
                    place = np.full(len(numbers), -1)
                    place[open] = np.arange(len(open))
                    mine = place[item[used]] >= 0
                    asks = np.zeros((len(present), len(open)), dtype=whole)
                    asks[row[mine], place[item[used[mine]]]] = count[used[mine]]
                    p, q = np.searchsorted(docs, [first, min(first + step, b)])
                    has = np.zeros((min(first + step, b) - first, len(present)), dtype=whole)
                    has[docs[p:q] - first, column[p:q]] = value[p:q]
                    score = has @ asks
                    least = best.least[open]
                    if len(score) > top:
                        least = np.maximum(least, np.partition(score, len(score) - top, axis=0)[len(score) - top])
                    at, which = np.nonzero(score >= least)
                    best.add(open[which], ids[first + at], score[at, which])
        yield pa.RecordBatch.from_arrays([pa.array(numbers[best.item]), pa.array(best.id), pa.array(best.score)], ["number", "id", "score"])

    if not len(vocabulary):
        return index.select(F.lit(0).cast("long").alias("number"), "id", F.lit(0).cast("long").alias("score")).where("false")
    return index.select("id", "m", "words", "counts").mapInArrow(visit, "number long, id long, score long")


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together up to the size of a part, so that whole strata are seen at once."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.nbytes
        if size >= PART_BYTES:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if kept:
        yield pa.Table.from_batches(kept)
