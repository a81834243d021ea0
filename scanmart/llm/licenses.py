"""License notices in texts, found by an exact set-similarity join with notice templates.

A text is cut into windows of words, half of each shared with the next, so that every stretch as
long as a template lies within one. A window matches a template if it holds the threshold's share
of the template's distinct words. Words are ordered by their frequency in the whole corpus, rarest
first, and three filters leave few pairs to compare, none of them a match lost:

* prefix: a match shares a word among the rarest of both sides, so only those are looked up;
* length: the window must hold enough template words at all;
* position: enough words must be left after the shared one on both sides.

Phrases are short templates whose words must all be there and also stand consecutively. Words are
runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.llm.texts import Texts, Words, chunks, hash_words, map_batches, ranges

# Names under which texts mention a license, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Opening words of the notices that the licenses' publishers give for use in files, by label.
NOTICES = {
    "agpl": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
            "as published by the Free Software Foundation",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc": "licensed under CC BY-NC",
    "cc-by-sa": "licensed under CC BY-SA",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
            "as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

MAX_TEMPLATE_WORDS = 1_000_000  # templates go to every task, so their number of words is bounded
_IS_BREAK = np.array([b < 0x30 or 0x39 < b < 0x41 or 0x5A < b < 0x61 or 0x7A < b < 0x80 for b in range(256)])


class Template(NamedTuple):
    label: str
    words: np.ndarray  # hashes, in order
    exact: bool


class Matches(NamedTuple):
    """Matches of a chunk, by text: template, first and last word, share of the template's words."""

    text: np.ndarray
    template: np.ndarray
    first: np.ndarray
    last: np.ndarray
    share: np.ndarray


def _words(texts: Texts) -> Words:
    return hash_words(texts, fold_case=True, breaks=_IS_BREAK)


def read_templates(phrases: Mapping[str, str], notices: Mapping[str, str]) -> list[Template]:
    """Hash the words of all templates."""
    given = [(label, text, True) for label, text in phrases.items()] + [(label, text, False) for label, text in notices.items()]
    found = [Template(label, _words(next(chunks(pa.array([text])))).hashes, exact) for label, text, exact in given]
    if any(not len(t.words) for t in found):
        raise ValueError("a template has no words")
    if sum(len(t.words) for t in found) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates have over {MAX_TEMPLATE_WORDS} words")
    return found


class TemplateIndex:
    """Templates of similar length, with their rarest words as an inverted index."""

    def __init__(self, templates: list[tuple[int, Template]], order: dict[int, int], threshold: float):
        self.ids = np.array([i for i, _ in templates])
        self.sequences = [np.array([order[w] for w in t.words.tolist()]) for _, t in templates]
        self.exact = np.array([t.exact for _, t in templates])
        self.stride = max(len(s) for s in self.sequences)
        self.words = len(order)
        self.holds = np.zeros((len(templates), self.words), dtype=bool)
        sets = [np.unique(s) for s in self.sequences]
        self.sizes = np.array([len(s) for s in sets])
        self.needed = np.where(self.exact, self.sizes, np.ceil(threshold * self.sizes - 1e-9)).astype(np.int64)
        postings = []
        for i, own in enumerate(sets):
            self.holds[i, own] = True
            postings += [(int(rank), i, place) for place, rank in enumerate(own[: self.sizes[i] - self.needed[i] + 1])]
        ranks, self.template, self.place = np.array(sorted(postings)).T
        self.begins = np.searchsorted(ranks, np.arange(self.words + 1))

    def candidates(self, window: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of (window, template) that match, and the share of the template's words.

        Takes the distinct words of all windows, sorted by window and rank.
        """
        begins = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        sizes = np.diff(np.append(begins, len(window)))
        row = np.repeat(np.arange(len(begins)), sizes)
        left = sizes[row] - (np.arange(len(window)) - begins[row])  # words from here to the window's end
        count = self.begins[rank + 1] - self.begins[rank]
        probe, posting = np.repeat(np.arange(len(window)), count), ranges(self.begins[rank], count)
        template = self.template[posting]
        needed = self.needed[template]
        passed = (sizes[row[probe]] >= needed) & (np.minimum(left[probe], self.sizes[template] - self.place[posting]) >= needed)
        pairs = np.unique(row[probe[passed]] * len(self.ids) + template[passed])
        row, template = np.divmod(pairs, len(self.ids))
        if not len(row):
            return row, template, row.astype(float)
        held = self.holds[np.repeat(template, sizes[row]), rank[ranges(begins[row], sizes[row])]]
        shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[row]) - sizes[row])
        match = shared >= self.needed[template]
        return window[begins[row[match]]], template[match], shared[match] / self.sizes[template[match]]

    def match(self, words: Words, rank: np.ndarray) -> list[Matches]:
        """Match all texts of a chunk; ``rank`` has every word's place in the order, or -1."""
        ends = np.cumsum(words.per_text)
        firsts, text_of = ends - words.per_text, words.text_of
        windows = words.per_text // self.stride + 1
        window_base = np.cumsum(windows) - windows
        known = np.flatnonzero(rank >= 0)
        home = window_base[text_of[known]] + (known - firsts[text_of[known]]) // self.stride
        second = home > window_base[text_of[known]]  # a word also lies in the window before its own
        window = np.concatenate([home, home[second] - 1])
        ranks = np.concatenate([rank[known], rank[known][second]])
        probed = np.zeros(int(windows.sum()), dtype=bool)
        probed[window[self.begins[ranks + 1] > self.begins[ranks]]] = True
        keys = np.unique((window * self.words + ranks)[probed[window]])
        if not len(keys):
            return []
        window, template, share = self.candidates(*np.divmod(keys, self.words))
        text = np.searchsorted(window_base, window, side="right") - 1
        begin = firsts[text] + (window - window_base[text]) * self.stride
        size = np.minimum(begin + 2 * self.stride, ends[text]) - begin
        found = []
        for i in np.unique(template).tolist():
            own = template == i
            if self.exact[i]:
                found.append(self._places(i, np.unique(ranges(begin[own], size[own])), rank, firsts, ends, text_of))
                continue
            row, at = np.repeat(np.arange(own.sum()), size[own]), ranges(begin[own], size[own])
            held = (rank[at] >= 0) & self.holds[i, rank[at]]
            row, at = row[held], at[held]
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            last = np.append(first[1:], len(row)) - 1
            base = firsts[text[own]]
            found.append(Matches(text[own], np.full(own.sum(), self.ids[i]), at[first] - base, at[last] - base, share[own]))
        return found

    def _places(self, i: int, at: np.ndarray, rank: np.ndarray, firsts: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> Matches:
        """Where a phrase's words stand consecutively."""
        phrase = self.sequences[i]
        at = at[at + len(phrase) <= ends[text_of[at]]]
        for k, word in enumerate(phrase):
            at = at[rank[at + k] == word]
        first = at - firsts[text_of[at]]
        return Matches(text_of[at], np.full(len(at), self.ids[i]), first, first + len(phrase) - 1, np.ones(len(at)))


def word_order(docs: DataFrame, templates: list[Template]) -> dict[int, int]:
    """Rank of every template word by its number of occurrences in all texts, rarest first.

    Only template words are counted, so the result is as small as the templates.
    """
    vocabulary = np.unique(np.concatenate([t.words for t in templates]))

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for texts in chunks(batch.column(0)):
            hashes = _words(texts).hashes
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            total += np.bincount(place[vocabulary[place] == hashes], minlength=len(vocabulary))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    counts = dict(map_batches(docs.select("text"), count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect())
    ranked = sorted(range(len(vocabulary)), key=lambda i: (counts.get(i, 0), i))
    return {int(vocabulary[i]): rank for rank, i in enumerate(ranked)}


def find_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    threshold: float = 0.85,
) -> DataFrame:
    """License mentions of every document of (doc_id, text).

    Returns doc_id, n_words and matches: an array of label, exact (a phrase, not a notice), first_word and
    last_word (numbered from 0) and share (of the template's distinct words). A notice at the border
    of two windows can be reported by both. Null and empty texts have no words and no matches;
    repeated rows are each reported; other columns are not read.
    """
    templates = read_templates(phrases, notices)
    order = word_order(docs, templates)
    groups: dict[int, list[tuple[int, Template]]] = {}
    for i, template in enumerate(templates):
        groups.setdefault(len(template.words).bit_length(), []).append((i, template))
    indexes = [TemplateIndex(group, order, threshold) for group in groups.values()]
    vocabulary = np.array(sorted(order), dtype=np.uint64)
    ranks = np.array([order[int(w)] for w in vocabulary])
    labels, exact = np.array([t.label for t in templates]), np.array([t.exact for t in templates])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(1)):
            words = _words(texts)
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            rank = np.where(vocabulary[place] == words.hashes, ranks[place], -1)
            found = [m for index in indexes for m in index.match(words, rank)]
            none = np.zeros(0, dtype=np.int64)
            text, template, first, last, share = (
                np.concatenate(columns) for columns in zip(Matches(none, none, none, none, none.astype(float)), *found)
            )
            by_text = np.lexsort((template, first, text))
            template = template[by_text]
            entries = pa.StructArray.from_arrays(
                [pa.array(labels[template].tolist(), pa.string()), pa.array(exact[template]),
                 pa.array(first[by_text]), pa.array(last[by_text]), pa.array(share[by_text])],
                names=["label", "exact", "first_word", "last_word", "share"],
            )
            cuts = pa.array(np.searchsorted(text[by_text], np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[texts.first: texts.first + len(texts)], pa.array(words.per_text), pa.ListArray.from_arrays(cuts, entries),
            ], names=["doc_id", "n_words", "matches"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), scan,
        "doc_id bigint, n_words bigint, matches array<struct<label: string, exact: boolean, first_word: bigint, last_word: bigint, share: double>>",
    )


def summarize_licenses(found: DataFrame) -> DataFrame:
    """One summary row per document: places and labels of phrases, all labels, and the greatest share."""
    phrases = F.filter("matches", lambda m: m["exact"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"), F.array_max(phrases["first_word"]).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License mentions of every document."""
    return summarize_licenses(find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet")))
