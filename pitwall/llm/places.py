"""Find word windows that stand in several places, over any number of documents.

A place is a document id and a word number. Windows travel as packed arrays, one
row for each batch of text and part, so a shuffle carries some 12 bytes a
window. Windows that repeat within a batch are settled there: only their first
place is sent on, which keeps a passage that a third of all documents share from
gathering in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

PART_BYTES = 8 << 20
FLUSH = 1 << 20

PACKED = "part long, ids binary, counts binary, places binary, hashes binary, settled boolean"
SCHEMA = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in ("ids", "counts", "places", "hashes")), ("settled", pa.bool_())])


def part_count(docs: DataFrame, text: str) -> int:
    """Parts of about PART_BYTES of text each; odd, so that ids with a common factor still spread."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return size // PART_BYTES + 1 | 1


def home(id: Column, parts: int) -> Column:
    """The part that holds a document."""
    return F.pmod(id, F.lit(parts))


def pack(part: np.ndarray, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None, settled: bool = False) -> Iterator[pa.RecordBatch]:
    """One row for each part; ids are stored once for each run of places."""
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    part, ids, places = part[order], ids[order], places[order].astype(np.uint32)
    hashes = hashes[order] if hashes is not None else None
    cuts = [*np.flatnonzero(np.diff(part, prepend=part[0] - 1)), len(part)]
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        runs = np.flatnonzero(np.concatenate([[True], ids[a + 1 : b] != ids[a : b - 1]]))
        rows.append({
            "part": int(part[a]),
            "ids": ids[a:b][runs].tobytes(),
            "counts": np.diff(runs, append=b - a).astype(np.uint32).tobytes(),
            "places": places[a:b].tobytes(),
            "hashes": hashes[a:b].tobytes() if hashes is not None else b"",
            "settled": settled,
        })
    yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


def unpack(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers and hashes (none if they were not sent) of packed places."""
    whole = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)
    return np.repeat(whole("ids", np.int64), whole("counts", np.uint32)), whole("places", np.uint32).astype(np.int64), whole("hashes", np.uint64)


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by hash, and for each place in it whether a new hash begins."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(hashes)]


def _repeated(new: np.ndarray, later: bool) -> np.ndarray:
    """Members of groups of two or more; with `later`, all of a group but its first."""
    return ~new if later else ~new | ~np.append(new[1:], True)


class Sender:
    """Collects the windows of documents that come in order of their ids, and packs them."""

    def __init__(self, parts: int, later: bool, hashed: bool = False) -> None:
        self.parts, self.later, self.hashed, self.kept, self.size = parts, later, hashed, [], 0

    def add(self, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.kept.append((ids, places, hashes))
        self.size += len(ids)
        if self.size >= FLUSH:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        ids, places, hashes = (np.concatenate(x) for x in zip(*self.kept))
        self.kept, self.size = [], 0
        order, new = _groups(hashes)
        settled = np.sort(order[_repeated(new, self.later)])
        yield from pack(ids[settled] % self.parts, ids[settled], places[settled], hashes[settled] if self.hashed else None, settled=True)
        first = np.sort(order[new])
        yield from pack((hashes[first] % np.uint64(self.parts)).astype(np.int64), ids[first], places[first], hashes[first])


def repeated_places(sent: DataFrame, parts: int, later: bool, hashed: bool = False) -> DataFrame:
    """From packed windows to the packed places of those that stand elsewhere too.

    With `later`, the first place of each window (smallest id, then number) is
    left out; with `hashed`, the windows' hashes come along. Both must be as
    the sender has them. The result is dealt by the documents' own parts.
    """

    def settle(rows: pa.Table) -> pa.Table:
        try:
            return settled(rows)
        finally:
            words.give_back_memory()

    def settled(rows: pa.Table) -> pa.Table:
        known = unpack(rows.filter(rows["settled"]))
        ids, places, hashes = unpack(rows.filter(pc.invert(rows["settled"])))
        order, new = _groups(hashes)
        shared = order[_repeated(new, False)]
        if later:
            shared = shared[np.lexsort((places[shared], ids[shared], hashes[shared]))]
            shared = shared[~_groups(hashes[shared])[1]]
        ids, places, hashes = (np.concatenate([a, b[shared]]) for a, b in zip(known, (ids, places, hashes)))
        order = np.argsort(ids, kind="stable")
        return pa.Table.from_batches(pack(ids[order] % parts, ids[order], places[order], hashes[order] if hashed else None), SCHEMA)

    return sent.groupBy("part").applyInArrow(settle, PACKED)
