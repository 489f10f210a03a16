"""Scan texts for licence notices with a suffix automaton of licence words.

The automaton holds every run of words of all templates. Streaming a text
through it gives, at each word, the longest template run that ends there;
long runs of one template that follow each other are chained into a span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm import words

#: Names of licences that count wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of common notices, in lower case and without punctuation.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("reserved", "all rights reserved"),
)
MIN_RUN = 2
MAX_GAP = 8
MIN_COVERED = 0.8

SPAN = "struct<label:string,first_word:long,last_word:long,covered:double>"


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, templates: Iterable[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for t, template in enumerate(templates):
            last = 0
            for i, word in enumerate(template):
                last = self._extend(last, word)
                self.ends[last].add((t, i))
        for v in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[v]] |= self.ends[v]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for the longest run of p with `word` after it, set apart from longer runs if need be."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = short
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = short
            p = self.link[p]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def suffixes(self, state: int) -> Iterator[int]:
        """The state itself and those of its shorter ends."""
        while state > 0:
            yield state
            state = self.link[state]

    def matches(self, stream: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest run that ends with it."""
        state = length = 0
        for word in stream:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def _chains(runs: list[tuple[int, int, set[tuple[int, int]]]], templates: list[tuple[str, int]]) -> list[tuple]:
    """Spans from runs (end word, length, places in templates): of each template, runs in order and close together.

    Every run continues whichever earlier chain covers most with it, so words of
    the template that stand in a gap don't lead a chain astray.
    """
    chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # template: (last word, place in template, words covered, first word)
    near: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # those that later runs may still continue
    for end, length, places in runs:
        for t, place in sorted(places):
            near[t] = [c for c in near[t] if end - c[0] <= templates[t][1] + MAX_GAP]
            chain = end, place, length, end - length + 1
            for last, at, covered, first in near[t]:
                if 0 < end - last <= length + MAX_GAP and place > at:
                    chain = max(chain, (end, place, covered + min(length, end - last, place - at), first), key=lambda c: (c[2], -c[3]))
            near[t].append(chain)
            if chain[2] >= MIN_COVERED * templates[t][1]:
                chains[t].append(chain)
    spans = []
    for t, found in chains.items():
        label, size = templates[t]
        apart: list[tuple[int, int, int]] = []  # words covered, first word, last word
        for last, _, covered, first in found:
            if not apart or first > apart[-1][2]:
                apart.append((covered, first, last))
            elif covered > apart[-1][0]:
                apart[-1] = covered, first, last
        spans += [(first, last, label, covered / size) for covered, first, last in apart]
    return sorted(spans)


def scan_licences(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: Iterable[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and notices in each text: id, n_words, phrases, notices.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lowered.
    `phrases` lists every place where the words of a phrase stand next to each
    other; `notices` lists spans that cover at least MIN_COVERED of a template,
    with gaps of at most MAX_GAP words. Words count from 0. There is one row for
    each input row, whatever its id; null and empty texts have no words and
    empty lists.
    """
    templates, phrases = list(templates), dict(phrases)
    wording = [wording.split() for _, wording in templates] + [p.split() for p in phrases]
    names = sorted({word for template in wording for word in template})
    number = {word: i for i, word in enumerate(names)}
    automaton = Automaton([[number[w] for w in template] for template in wording])
    sizes = [(label, len(w)) for (label, _), w in zip(templates, wording)]
    whole = {len(templates) + i: (len(p.split()), label) for i, (p, label) in enumerate(phrases.items())}
    complete = [[(size, whole[t][1]) for t, i in places if t in whole and i + 1 == (size := automaton.length[v]) == whole[t][0]] for v, places in enumerate(automaton.ends)]
    ending = [[phrase for u in automaton.suffixes(v) for phrase in complete[u]] for v in range(len(complete))]
    runs_of = [{(t, i) for t, i in places if t not in whole} for places in automaton.ends]
    hashes = words.split(pa.array(names, pa.string())).hash
    by_hash = np.argsort(hashes)
    known = hashes[by_hash]
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[known & np.uint64(0xFFFF)] = True

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            found = words.split(chunk["text"], words.PLAIN, lower=True)
            at = np.flatnonzero(maybe[found.hash & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(known, found.hash[at]), len(known) - 1)
            hit = known[place] == found.hash[at]
            at, tokens = at[hit], by_hash[place[hit]]
            row = np.searchsorted(found.first, at, "right") - 1
            breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0)) + 1
            edges = [0, *breaks.tolist(), len(at)]
            named, runs = defaultdict(list), defaultdict(list)
            for a, b in zip(edges, edges[1:]):
                if b - a < MIN_RUN:
                    continue
                r = int(row[a])
                word, last = int(at[a] - found.first[r]), (0, 0)
                for state, length in automaton.matches(tokens[a:b].tolist()):
                    if length <= last[1] and last[1] >= MIN_RUN:
                        runs[r].append((word - 1, last[1], runs_of[last[0]]))
                    named[r] += [(label, word - size + 1) for size, label in ending[state] if size <= length]
                    word, last = word + 1, (state, length)
                if last[1] >= MIN_RUN:
                    runs[r].append((word - 1, last[1], runs_of[last[0]]))
            phrase = [[{"label": label, "first_word": w} for label, w in named.get(r, ())] for r in range(len(chunk))]
            spans = [[dict(zip(("first_word", "last_word", "label", "covered"), s)) for s in _chains(runs.get(r, []), sizes)] for r in range(len(chunk))]
            yield pa.RecordBatch.from_arrays([chunk[0], pa.array(found.counts), pa.array(phrase, _PHRASES), pa.array(spans, _SPANS)], ["id", "n_words", "phrases", "notices"])

    kind = docs.schema[id].dataType.simpleString()
    result = docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(scan, f"id {kind}, n_words long, phrases array<struct<label:string,first_word:long>>, notices array<{SPAN}>")
    return result.withColumnRenamed("id", id)


_PHRASES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))
