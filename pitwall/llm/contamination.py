"""Find benchmark items in documents, whole or slightly changed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of windows this similar rarely differ in more bits; two independent ones hardly ever both do.
RADIUS = 16
PRINTS = 2
#: Items looked for in one pass over the documents.
BLOCK = 20_000
#: Characters of scripts that put no space between words, and their punctuation.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_UNSPACED_MARKS = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


def _plain_words(texts: pa.Array) -> words.Words:
    """Runs of letters, digits and characters beyond ASCII, in lower case; single characters in scripts without spaces."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED_MARKS, " ")
    return words.split(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "), words.PLAIN)


class _Items:
    """Benchmark items by length, with an index of their fingerprints' blocks.

    `shared` has the shingles that stand several times in the whole benchmark, in
    order, and their weights, so items are found alike whatever others are looked
    for with them.
    """

    def __init__(self, ids: list, texts: list[str | None], shared: tuple[np.ndarray, np.ndarray]) -> None:
        found = _plain_words(pa.array(texts, pa.string()))
        hashes, at = words.windows(found, SHINGLE)
        row = np.searchsorted(found.first, at, "right") - 1
        self.ids, self.sizes = ids, found.counts - SHINGLE + 1
        self.known, self.shared = np.unique(hashes), shared
        self.often = np.zeros(1 << 20, dtype=bool)
        self.often[shared[0] & np.uint64(0xFFFFF)] = True
        self.weight = self.weigh(self.known)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known & np.uint64(0xFFFFF)] = True
        self.bags = np.split(hashes, np.searchsorted(row, np.arange(1, len(ids))))
        lengths = np.array([len(bag) for bag in self.bags])
        self.lengths = np.unique(lengths[lengths > 0]).tolist()
        self.index = {}
        for size in self.lengths:
            same = np.flatnonzero(lengths == size)
            prints = [np.concatenate([fingerprints(self.bags[r], self.weigh(self.bags[r]), np.zeros(1, dtype=np.int64), size, k) for r in same]) for k in range(PRINTS)]
            self.index[size] = same, [_BlockIndex(p) for p in prints]
        self._list_holders(hashes, row)
        self.short = {size: self._exact(found, size) for size in range(1, SHINGLE) if (found.counts == size).any()}

    def _list_holders(self, hashes: np.ndarray, row: np.ndarray) -> None:
        """For each known shingle, the items that hold it and how often; and the weight of each item."""
        place = np.searchsorted(self.known, hashes)
        pairs, self.times = np.unique(place * len(self.ids) + row, return_counts=True)
        self.holder = pairs % max(len(self.ids), 1)
        self.first_holder = np.searchsorted(pairs, np.arange(len(self.known) + 1) * len(self.ids))
        self.total = np.bincount(row, self.weigh(hashes), minlength=len(self.ids))

    @staticmethod
    def _exact(found: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the items of `size` words, in order, and the items."""
        hashes, at = words.windows(found, size)
        row = np.searchsorted(found.first, at, "right") - 1
        whole = found.counts[row] == size
        order = np.argsort(hashes[whole], kind="stable")
        return hashes[whole][order], row[whole][order]

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each shingle among those of all items, or -1."""
        place = np.full(len(hashes), -1)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        if len(self.known):
            near = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            place[at] = np.where(self.known[near] == hashes[at], near, -1)
        return place

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Shingles that stand in the benchmark several times weigh less, others 1."""
        weights, (several, less) = np.ones(len(hashes)), self.shared
        if len(several):
            at = np.flatnonzero(self.often[hashes & np.uint64(0xFFFFF)])
            near = np.minimum(np.searchsorted(several, hashes[at]), len(several) - 1)
            weights[at] = np.where(several[near] == hashes[at], less[near], 1.0)
        return weights


class _BlockIndex:
    """Fingerprints by the values of RADIUS + 1 blocks of their bits: two within the radius agree in one at least."""

    edges = np.array([64 * i // (RADIUS + 1) for i in range(RADIUS + 2)], dtype=np.uint64)

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.holds = np.zeros((RADIUS + 1, int((1 << np.diff(self.edges)).max()), len(prints)), dtype=bool)
        for i, mark in enumerate(prints):
            self.holds[np.arange(RADIUS + 1), self._values(mark), i] = True

    def _values(self, mark: np.uint64) -> np.ndarray:
        return (mark >> self.edges[:-1] & (np.uint64(1) << np.diff(self.edges)) - np.uint64(1)).astype(np.int64)

    def within(self, mark: np.uint64) -> np.ndarray:
        """Indexes of the fingerprints that differ from one in RADIUS bits at most."""
        near = np.flatnonzero(self.holds[np.arange(RADIUS + 1), self._values(mark)].any(axis=0))
        return near[np.bitwise_count(self.prints[near] ^ mark) <= RADIUS]


def fingerprints(hashes: np.ndarray, weights: np.ndarray, start: np.ndarray, size: int, number: int = 0) -> np.ndarray:
    """SimHash of each run of `size` shingles from `start`: the bits that most of their weight has set. Each number gives an independent one."""
    low = start.min()
    part = slice(low, start.max() + size)
    own = words.mix(hashes[part] + np.uint64(number)) if number else hashes[part]
    bits = (own[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    sums = np.vstack([np.zeros(64), np.cumsum((2.0 * bits - 1) * weights[part, None], axis=0)])
    return ((sums[start - low + size] - sums[start - low] > 1e-9) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _similarity(a: np.ndarray, b: np.ndarray, weigh) -> float:
    """Weight of the shingles that both bags hold, as a part of all their weight."""
    both, column = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(column[: len(a)], minlength=len(both)), np.bincount(column[len(a) :], minlength=len(both))
    weight = weigh(both)
    return float((np.minimum(x, y) * weight).sum() / (np.maximum(x, y) * weight).sum())


def _short_leaks(items: _Items, found: words.Words) -> Iterator[tuple[int, int, float, int, int]]:
    """Items too short for a shingle that stand in a text word by word: text, item, similarity, first word, number of words."""
    for size, (known, item) in items.short.items():
        hashes, at = words.windows(found, size)
        low, high = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
        hit = np.flatnonzero(high > low)
        row = np.searchsorted(found.first, at[hit], "right") - 1
        _, first = np.unique(row * len(known) + low[hit], return_index=True)
        for text, i in zip(row[first].tolist(), hit[first].tolist()):
            yield from ((text, r, 1.0, int(at[i] - found.first[text]), size) for r in item[low[i] : high[i]].tolist())


def _longer_items(items: _Items, hashes: np.ndarray, weights: np.ndarray) -> dict[int, tuple[float, int, int]]:
    """Items with more shingles than the text that are similar to all of it."""
    place, times = np.unique(items.place(hashes), return_counts=True)
    place, times = place[place >= 0], times[place >= 0]
    holders = items.first_holder[place + 1] - items.first_holder[place]
    at = np.arange(holders.sum()) + np.repeat(items.first_holder[place + 1] - np.cumsum(holders), holders)
    both = np.minimum(items.times[at], np.repeat(times, holders)) * np.repeat(items.weight[place], holders)
    common = np.bincount(items.holder[at], both, minlength=len(items.ids))
    best = {}
    for r in np.flatnonzero((common > 0) & (common >= SIMILARITY * (weights.sum() + items.total - common) - 1e-9)).tolist():
        if len(items.bags[r]) > len(hashes) and (similar := _similarity(hashes, items.bags[r], items.weigh)) >= SIMILARITY:
            best[r] = similar, 0, len(hashes) + SHINGLE - 1
    return best


def _leaks(items: _Items, hashes: np.ndarray) -> dict[int, tuple[float, int, int]]:
    """For one text's shingles: items found, each with its best similarity, first word and number of words."""
    weights, known = items.weigh(hashes), items.place(hashes) >= 0
    surplus = np.append(0, np.cumsum(weights * (known - SIMILARITY)))
    best: dict[int, tuple[float, int, int]] = {}
    for size in items.lengths:
        # A window that is similar to an item has most of its weight in shingles of items.
        start = np.flatnonzero(surplus[size:] - surplus[:-size] >= -1e-9) if size <= len(hashes) else ()
        if not len(start):
            continue
        same, indexes = items.index[size]
        for i, *marks in zip(start.tolist(), *(fingerprints(hashes, weights, start, size, k) for k in range(PRINTS))):
            for r in {r for index, mark in zip(indexes, marks) for r in same[index.within(mark)].tolist()}:
                similar = _similarity(hashes[i : i + size], items.bags[r], items.weigh)
                if similar >= SIMILARITY and similar > best.get(r, (0, 0, 0))[0]:
                    best[r] = similar, i, size + SHINGLE - 1
    if len(hashes) < items.lengths[-1] and surplus[-1] >= -1e-9:
        best |= _longer_items(items, hashes, weights)
    return best


def _shared_weights(benchmark: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand n > 1 times in the benchmark, and 1 / n; far fewer than the benchmark has words."""

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            hashes, counts = np.unique(words.windows(_plain_words(chunk["text"]), SHINGLE)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    counted = benchmark.select("text").mapInArrow(shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    several = counted.where("n > 1").toArrow()
    hashes = several["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], 1 / several["n"].to_numpy()[order]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: id, item, similarity, first_word, n_words.

    Every window of an item's length is compared with the items of that length:
    first by SimHash fingerprints, one of which may differ in RADIUS bits at
    most, then by the exact weighted similarity of their five-word shingles,
    which must reach SIMILARITY. Shingles that n places of the benchmark have
    weigh 1 / n. A document shorter than an
    item is compared with it as a whole. Items of fewer than five words have no
    shingle and must stand in the document word by word. Words are runs of
    letters, digits and characters beyond ASCII, in lower case; in scripts that
    put no space between words, each character is one. first_word counts from
    0. Null and empty texts hold nothing; equal rows and items give a pair
    each. Documents without leaks have no row.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id), (benchmark, item)))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def search(sent: Broadcast[_Items], item_type: pa.DataType):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = sent.value
            for chunk in words.chunks(batches):
                hashes, at = words.windows(found := _plain_words(chunk["text"]), SHINGLE)
                first = np.searchsorted(at, found.first)
                hits = np.flatnonzero(items.place(hashes) >= 0)
                leaks = [(row, r, *leak) for row in np.unique(np.searchsorted(first, hits, "right") - 1) for r, leak in _leaks(items, hashes[first[row] : first[row + 1]]).items()]
                leaks += _short_leaks(items, found)
                if leaks:
                    row, r, similar, word, size = zip(*leaks)
                    yield pa.RecordBatch.from_arrays([chunk["id"].take(pa.array(row)), pa.array([items.ids[i] for i in r], item_type), pa.array(similar), pa.array(word), pa.array(size)], ["id", "item", "similarity", "first_word", "n_words"])

        return run

    schema = f"id {kind}, item {item_kind}, similarity double, first_word long, n_words long"
    found, block = None, benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    shared = _shared_weights(block)
    rows = block.toLocalIterator()
    while True:
        part = [row for _, row in zip(range(BLOCK), rows)]
        if part or found is None:
            items = _Items([row["item"] for row in part], [row["text"] for row in part], shared)
            more = texts.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(items), pa.int64() if item_kind in ("bigint", "int") else None), schema)
            found = more if found is None else found.unionByName(more)
        if len(part) < BLOCK:
            return found.withColumnsRenamed({"id": id, "item": item})
