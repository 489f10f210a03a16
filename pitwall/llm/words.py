"""Words of whole Arrow text columns as numpy arrays.

Word characters are told apart by their UTF-8 bytes, so a batch is split and
hashed without a Python object per word. All functions treat a null text as
empty. A word's hash depends on its bytes alone, so hashes of different tasks,
batches and runs agree.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_table(separators: Iterable[int]) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between ASCII white space, case and punctuation kept.
SPACED = byte_table([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters, digits and all characters beyond ASCII.
PLAIN = byte_table(b for b in range(0x80) if not chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a chunk of texts; those of text i are first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # byte position of each word
    length: np.ndarray  # bytes of each word
    first: np.ndarray  # index of each text's first word, and the number of words
    hash: np.ndarray  # uint64

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def index(self) -> np.ndarray:
        """Number of each word in its text, from 0."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words with the given indices as an Arrow column."""
        ends = np.append(0, np.cumsum(self.length[at]))
        bytes = np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], self.length[at])
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(self.data[bytes])])

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.start[i] + self.length[i]].tobytes().decode()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 hashes, one to one."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return (h ^ (h >> np.uint64(29))) * _BASE


class _Powers:
    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            self.up, self.down = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, dtype=np.uint64))]) for b in (_BASE, _INVERSE))
        return self.up, self.down


_POWERS = _Powers()


def split(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of each text: runs of the bytes that `inside` marks, A-Z lowered on request."""
    texts = pc.fill_null(texts, "")
    if pa.types.is_large_string(texts.type):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    else:
        offsets = np.frombuffer(texts.buffers()[1] or b"\0" * 4, dtype=np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint64))
    word = inside[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = word[edges]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, start, start, first, start.astype(np.uint64))
    up, down = _POWERS.get(len(data))
    values = (data.astype(np.uint64) + np.uint64(1)) * word * up[: len(data)]
    hashes = mix(np.add.reduceat(values, start) * down[start])
    return Words(data, start, np.add.reduceat(word, start, dtype=np.int64), first, hashes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total, done, part, width, scale = None, 0, words.hash, 1, int(_STEP)
    while True:  # doubles the width, and adds the widths that make up `size`
        if size & width:
            piece = part[done : done + n]
            total = piece.copy() if total is None else total + piece * np.uint64(pow(int(_STEP), done, 1 << 64))
            done += width
        if done == size:
            break
        part = part[:-width] + part[width:] * np.uint64(scale)
        width, scale = width * 2, scale * scale % (1 << 64)
    at = np.flatnonzero(words.left()[:n] >= size)
    return mix(total[at]), at


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, one row at least, so that memory stays bounded."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system, where the C library can: Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
