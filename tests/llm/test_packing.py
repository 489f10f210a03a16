"""Packed sequences give back every token once and keep their limits."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing
from pitwall.llm.packing import Limits, load_vocabulary, pack


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 4, 64), Limits(64, 8, 24), Limits(32, 1, 32)])
def test_pieces_join_to_the_examples(spark, tokenizer, limits):
    r = random.Random(8)
    text = lambda n: " ".join(r.choices(["the", "Käse", "don't", "12", "\n\n", "中文", "of"], k=n))
    # Made-up prompts and answers.
    rows = [(i, r.choice([None, text(9), text(60)]), text(r.choice([1, 3, 20, 200])), 1) for i in range(80)]
    rows += [(100, None, None, 1), (101, "", "", 1), (102, "ask", "<|endoftext|>", 1), (None, "ask", "say", 1), (103, None, text(9000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string, offset long").repartition(2)
    found = pack(docs, load_vocabulary(), prompt="prompt", limits=limits).collect()

    examples, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        examples[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    free = {}
    for id, prompt, answer, _ in rows:
        free[id] = len(ids(tokenizer, prompt))
        pieces = sorted(examples[id], key=lambda row: row.start)
        whole = ids(tokenizer, prompt) + ids(tokenizer, answer) + [1]
        assert [row.start for row in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == whole
        assert {row.doc_tokens for row in pieces} == {len(whole)}
    for pieces in sequences.values():
        pieces.sort(key=lambda row: row.offset)
        assert [row.offset for row in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        size = sum(row.length for row in pieces)
        loss = sum(max(0, row.length - max(0, free[row.doc_id] - row.start)) for row in pieces)
        assert size <= limits.tokens and len(pieces) <= limits.segments and loss <= limits.loss_tokens
        assert size & (size - 1) == 0


def test_long_texts_have_the_tokens_of_the_whole(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "LONG", 40)
    monkeypatch.setattr(packing, "LONG_RUN", 5)
    encode = packing._encoder(load_vocabulary())
    for text in ["", "ab cd " * 50 + " " * 9 + "x", "a\n\n\n\n\n\n\nb", "   \t      é  ", " " * 30, "it's \x1c\x1c\x1c\x1c\x1c\x1c 中文 " * 9]:
        assert [int(id) for part in encode(text) for id in part] == ids(tokenizer, text)


def test_no_documents_fill_no_sequence(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), load_vocabulary()).collect() == []
