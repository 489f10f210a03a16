"""Remove passages that stand earlier in the corpus, word by word.

Anchors find them: windows of a few words, hashed only where the word number
modulo PERIOD lies in a difference cover. Any two copies of a passage of WIDTH
words share an anchor at the same offset, whatever their word numbers, so only
windows around anchors that occur twice are hashed at full width and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import places, rows, words

PERIOD = 13
#: Every difference modulo PERIOD is one between two of these.
COVER = (0, 1, 3, 9)
WIDTH = 20


def _in_order(docs: pa.Table) -> pa.Table:
    """By id; rows that share an id by text, as the parts of one document."""
    ids = docs["id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return docs.take(np.argsort(ids))
    return docs.take(pc.sort_indices(docs, [("id", "ascending"), ("text", "ascending")]))


def _numbered(docs: pa.Table) -> Iterator[tuple[pa.RecordBatch, words.Words, np.ndarray]]:
    """Chunks of rows in order, their words, and for each row the words before it under the same id."""
    last, done = None, 0
    for chunk in words.chunks(docs.combine_chunks().to_batches()):
        found = words.split(chunk["text"])
        ids, before = chunk["id"].to_numpy(), np.zeros(len(chunk), dtype=np.int64)
        before[0] = done if ids[0] == last else 0
        for i in np.flatnonzero(ids[1:] == ids[:-1]) + 1:
            before[i] = before[i - 1] + found.counts[i - 1]
        last, done = ids[-1], before[-1] + found.counts[-1]
        yield chunk, found, before


def _marks(shared: tuple[np.ndarray, np.ndarray], ids: np.ndarray, found: words.Words, before: np.ndarray) -> np.ndarray:
    """Which words of a chunk are among the places, which are in order of ids."""
    owners, numbers = shared
    low, high = np.searchsorted(owners, ids, "left"), np.searchsorted(owners, ids, "right")
    row = np.repeat(np.arange(len(ids)), high - low)
    number = numbers[np.arange(len(row)) + np.repeat(high - np.cumsum(high - low), high - low)] - before[row]
    inside = (number >= 0) & (number < found.counts[row])
    marks = np.zeros(len(found.start), dtype=bool)
    marks[(found.first[row] + number)[inside]] = True
    return marks


def _by_id(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, numbers, _ = places.unpack(packed)
    order = np.argsort(ids, kind="stable")
    return ids[order], numbers[order]


def _without(found: words.Words, gone: np.ndarray, row: int, end: int) -> str:
    """The text of a row, which ends at byte `end`, without the words that go and the white space after them."""
    a, b = found.first[row], found.first[row + 1]
    begins = np.append(found.start[a:b], end)
    edges = np.flatnonzero(np.diff(~gone[a:b], prepend=False, append=False))
    return b"".join(found.data[begins[i] : begins[j]].tobytes() for i, j in zip(edges[::2], edges[1::2])).decode()


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Cut out every word that lies in a run of `width` words which also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one.
    Words stand between ASCII white space; runs are judged on the given texts,
    not on what is left of them. Returns the rows with their texts cut and with
    n_words and n_removed (long); columns of those names are replaced. Texts in
    which nothing repeats stay as they are; a null text stays null with no
    words. Rows that share an id (or have none) count as parts of one document,
    in order of their text, so the second of two equal rows is emptied. A
    missing id comes before all others. Runs are equal if their 64-bit hashes
    are.
    """
    anchor = width - PERIOD + 1
    if anchor < 2:
        raise ValueError(f"width must be at least {PERIOD + 1}")
    parts = places.part_count(docs, text)
    own = rows.wrap(docs, id, text)
    own = own.withColumn("home", places.home(F.col("id"), parts))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = places.Sender(parts, later=False)
        for batch in batches:
            for chunk in words.chunks([batch.take(np.argsort(batch["id"].to_numpy()))]):
                found = words.split(chunk["text"])
                hashes, at = words.windows(found, anchor)
                number = found.index()[at]
                aligned = np.isin(number % PERIOD, COVER)
                owners = np.repeat(chunk["id"].to_numpy(), found.counts)[at[aligned]]
                yield from sender.add(owners, number[aligned], hashes[aligned])
            yield from sender.flush()

    def around(docs: pa.Table, shared: pa.Table) -> pa.Table:
        sender, out, anchored = places.Sender(parts, later=True), [], _by_id(shared)
        for chunk, found, before in _numbered(_in_order(docs)):
            ids = chunk["id"].to_numpy()
            marked = np.append(0, np.cumsum(_marks(anchored, ids, found, 0 * before)))
            hashes, at = words.windows(found, width)
            near = marked[at + PERIOD] > marked[at]
            at = at[near]
            out += sender.add(np.repeat(ids, found.counts)[at], (found.index() + np.repeat(before, found.counts))[at], hashes[near])
        return pa.Table.from_batches([*out, *sender.flush()], places.SCHEMA)

    def cut(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        out, starts = [], _by_id(repeated)
        for chunk, found, before in _numbered(_in_order(docs)):
            begun = np.append(0, np.cumsum(_marks(starts, chunk["id"].to_numpy(), found, before)))
            at = np.arange(len(found.start))
            gone = begun[at + 1] > begun[np.maximum(at + 1 - width, 0)]
            removed = np.diff(np.append(0, np.cumsum(gone))[found.first])
            texts = chunk["text"]
            if removed.any():
                ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
                texts = pa.array([_without(found, gone, i, ends[i]) if removed[i] else texts[i].as_py() for i in range(len(chunk))], pa.string())
            out.append(pa.table([chunk["id"], texts, chunk["rest"], pa.array(found.counts), pa.array(removed)], names=["id", "text", "rest", "n_words", "n_removed"]))
        return pa.concat_tables(out)

    by_home = own.groupBy("home")
    shared = places.repeated_places(own.select("id", "text").mapInArrow(anchors, places.PACKED), parts, later=False)
    sent = by_home.cogroup(shared.groupBy("part")).applyInArrow(around, places.PACKED)
    repeated = places.repeated_places(sent, parts, later=True)
    result = own.select("id", "text", "rest").schema.add("n_words", "long").add("n_removed", "long")
    done = by_home.cogroup(repeated.groupBy("part")).applyInArrow(cut, result)
    return rows.unwrap(done, docs, id, text, "n_words", "n_removed")
