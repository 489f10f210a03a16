"""Pack tokenised examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and tokens that bear loss. Each
step places the example whose demand points most nearly where room is left: the
largest dot product of the two vectors. A gap that no whole example fits is
filled by cutting one. Every task packs the examples that it reads, so nothing is
shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

#: How byte-level vocabularies split a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are tokenised in parts of about so many characters.
LONG = 1 << 20
#: White space of so many characters is tokenised on its own.
LONG_RUN = 10_000
#: Examples to choose from at a time.
POOL = 512
#: Tokens of finished sequences that a task sends on together.
FLUSH = 1 << 20


@dataclass(frozen=True)
class Limits:
    """What fits into one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def load_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary file of the `tokenizers` library, special tokens left out.

    By default the file is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte[c] for c in token): id for token, id in content["model"]["vocab"].items() if token not in special}


def _encoder(vocabulary: dict[bytes, int]) -> Callable[[str], list[np.ndarray]]:
    """Tokenise texts of any length.

    Long texts go in parts whose tokens are those of the whole, since no token
    spans a letter and the blank after it. A long run of white space is one
    piece, but for its last character if a word follows.
    """
    encoding, unsplit = (tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={}) for pattern in (PIECES, "(?s:.+)"))
    gap, run = regex.compile(r"[a-zA-Z](?= [a-zA-Z])"), regex.compile(rf"\p{{White_Space}}{{{LONG_RUN},}}")

    def encode(text: str) -> list[np.ndarray]:
        found, start = [], 0
        for blank in run.finditer(text) if len(text) > LONG_RUN else ():
            end = blank.end() - (blank.end() < len(text))
            found += [*encode_parts(text[start : blank.start()]), unsplit.encode_to_numpy(text[blank.start() : end])]
            start = end
        return found + encode_parts(text[start:])

    def encode_parts(text: str) -> list[np.ndarray]:
        found, start = [], 0
        while len(text) - start > LONG and (cut := gap.search(text, start + LONG)):
            found.append(encoding.encode_to_numpy(text[start : cut.end()], disallowed_special=()))
            start = cut.end()
        return [*found, encoding.encode_to_numpy(text[start:], disallowed_special=())]

    return encode


class _Packer:
    """Fills one sequence after another from a pool of examples."""

    def __init__(self, limits: Limits) -> None:
        self.limits, self.examples, self.sequences, self.rows, self.size = limits, [], 0, [], 0
        self.tokens, self.free = np.zeros(POOL, dtype=np.int64), np.zeros(POOL, dtype=np.int64)

    def add(self, id: object, ids: np.ndarray, free: int) -> None:
        """One more example, whose first `free` tokens bear no loss. What fills whole sequences is placed at once."""
        start, full = 0, self.limits.tokens
        while len(ids) - start > full and full - max(0, free - start) <= self.limits.loss_tokens:
            self._close([(id, ids, start, full)], full)
            start += full
        if len(self.examples) == POOL:
            self.fill()
        n = len(self.examples)
        self.tokens[n], self.free[n] = len(ids) - start, max(0, free - start)
        self.examples.append((id, ids, start))

    def fill(self) -> None:
        """One sequence out of the pool."""
        most, placed = self.limits, []
        room, segments, loss = most.tokens, most.segments, most.loss_tokens
        while room and segments and self.examples:
            n = len(self.examples)
            tokens, free = self.tokens[:n], self.free[:n]
            take = np.minimum(np.minimum(tokens, room), free + loss)
            if segments > 1:
                fit = take * (room / most.tokens**2) + np.maximum(take - free, 0) * (loss / most.loss_tokens**2) + segments / most.segments**2
                whole = take == tokens
                at = int(np.argmax(np.where(whole, fit, 0) if whole.any() else fit))
            else:
                at = int(np.argmax(take))
            size = int(take[at])
            if not size:
                break
            id, ids, start = self.examples[at]
            placed.append((id, ids, start, size))
            room, segments, loss = room - size, segments - 1, loss - max(0, size - int(free[at]))
            if size < tokens[at]:
                self.examples[at] = (id, ids, start + size)
                tokens[at], free[at] = tokens[at] - size, max(0, free[at] - size)
            else:
                last = self.examples.pop()
                if at < n - 1:
                    self.examples[at], tokens[at], free[at] = last, tokens[-1], free[-1]
        self._close(placed, most.tokens - room)

    def _close(self, placed: list, size: int) -> None:
        """Number a sequence. One that isn't full is cut into lengths that are powers of two, which need no padding."""
        room = offset = 0
        self.size += size
        for id, ids, start, length in placed:
            while length:
                if not room:
                    room = size if size == self.limits.tokens else 1 << size.bit_length() - 1
                    size, offset, self.sequences = size - room, 0, self.sequences + 1
                part = min(length, room)
                self.rows.append((id, start, part, ids[start : start + part].tobytes(), len(ids), self.sequences - 1, offset))
                start, length, room, offset = start + part, length - part, room - part, offset + part


def pack(docs: DataFrame, vocabulary: dict[bytes, int], id: str = "doc_id", text: str = "text", prompt: str | None = None, end: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Pack the tokens of all texts into sequences within the limits.

    The tokens of a row are those of its `prompt` column (if given; they bear no
    loss), those of its text, and `end`. Null counts as empty, so every row has
    one token at least. Names of special tokens in a text are ordinary text.

    One row for each piece of an example that stands in one sequence: id, start
    (tokens of the example before the piece), length, ids (unsigned 32-bit,
    little-endian), doc_tokens, sequence_id and offset in the sequence. A
    sequence has `limits.tokens` tokens or a power of two, so none needs padding.
    Repeated rows are packed each on their own; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(known.value)
        packer, first = _Packer(limits), TaskContext.get().partitionId() << 40

        def finished(id_type: pa.DataType) -> pa.RecordBatch:
            columns = [list(column) for column in zip(*packer.rows)] or [[]] * len(names)
            columns[5] = [first + number for number in columns[5]]
            packer.rows, packer.size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3])], names)

        id_type = None
        for chunk in words.chunks(batches):
            id_type = chunk["id"].type
            for key, asked, answer in zip(*(chunk[c].to_pylist() for c in ("id", "prompt", "text"))):
                before = encode(asked or "") if prompt else []
                packer.add(key, np.concatenate([*before, *encode(answer or ""), [end]]).astype("<u4"), sum(map(len, before)))
                if packer.size >= FLUSH:
                    yield finished(id_type)
        while packer.examples:
            packer.fill()
        if packer.rows:
            yield finished(id_type)

    asked = docs[prompt].cast("string") if prompt else F.lit("")
    rows = docs.select(docs[id].alias("id"), asked.alias("prompt"), docs[text].cast("string").alias("text"))
    packed = rows.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id)
