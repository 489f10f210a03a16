"""Count the tokens of texts under a unigram vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

#: Stands before each word, as the vocabulary has it.
MARK = "▁"
#: Words whose counts a task remembers; it forgets all and goes on when there are more.
REMEMBERED = 300_000


def load_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece model with log-probabilities by Zipf's law over their order.

    The default is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -log(rank) - total for rank, i in enumerate(ids, 1)}


class Counter:
    """Tokens on the likeliest path through a word.

    Words are taken in order, which is a walk through their trie: the forward
    scores of the letters that a word shares with the one before are kept.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0

    def count(self, distinct: Iterable[str]) -> dict[str, int]:
        """Token counts of words; a character in no piece counts as one token for each of its bytes."""
        counts, get, last = {}, self.pieces.get, ""
        score, tokens = [0.0], [0]
        for word in sorted(distinct):
            same = len(os.path.commonprefix((word, last)))
            del score[same + 1 :], tokens[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                best, n = score[end - 1] + size * self.unknown, tokens[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    piece = get(word[start:end])
                    if piece is not None and (piece + score[start], -tokens[start] - 1) > (best, -n):
                        best, n = piece + score[start], tokens[start] + 1
                score.append(best)
                tokens.append(n)
            counts[word], last = tokens[-1], word
        return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and tokens of each text: id, n_words, n_tokens.

    Words stand between ASCII white space and are cut into pieces one by one,
    each with MARK before it. There is one row for each input row; null and
    empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = Counter(shared.value), {}
        for chunk in words.chunks(batches):
            found = words.split(chunk["text"])
            hashes, at, column = np.unique(found.hash, return_index=True, return_inverse=True)
            keys = hashes.tolist()
            if len(known) > REMEMBERED:
                known.clear()
            new = {MARK + found.text(at[i]): key for i, key in enumerate(keys) if key not in known}
            known.update((new[word], n) for word, n in counter.count(new).items())
            tokens = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[column]
            through = np.append(0, np.cumsum(tokens))
            yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(found.counts), pa.array(np.diff(through[found.first]))], ["id", "n_words", "n_tokens"])

    kind = docs.schema[id].dataType.simpleString()
    counted = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(count, f"id {kind}, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id)
