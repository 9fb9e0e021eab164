"""License statements in texts, by an exact set-similarity join with templates.

The blocks of a text are all its runs of words that are at most half as long again as a
template, whatever its line breaks. Blocks and templates are compared as sets of words, in
one global order, rarest in the corpus first. A block that holds enough of a template must
hold one of the template's first few words in that order, so only blocks around such words
are candidates; the number of template words near it, and of those that come later in the
order, then bound the overlap, and what is left is counted exactly. No block that meets the
threshold is missed, and words scattered over a text are no statement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import alphanumeric_words

CONTAINMENT = 0.9

#: Phrases that name a license wherever their words stand together, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wordings of license statements, by label.
TEMPLATES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "Boost Software License, Version 1.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("epl", "Eclipse Public License"),
    ("gpl-2.0", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
]


def block_length(n_words: int) -> int:
    """The most words that a block may have beside a template of ``n_words``."""
    return n_words + n_words // 2


class TemplateIndex:
    """Templates as word sets in the global order, indexed by the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float, frequency: dict[bytes, int]):
        self.templates, self.prefixes = [], {}
        for number, (label, text) in enumerate(templates):
            words = alphanumeric_words(text)
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            for i, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.prefixes.setdefault(word, []).append((number, frozenset(ordered[i:])))
            self.templates.append((label, len(ordered), needed, block_length(len(words))))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some block holds, with the largest share held."""
        found: dict[str, float] = {}
        rare = self.prefixes.keys() & set(words)
        for at, word in enumerate(words) if rare else ():
            if word not in rare:
                continue
            for number, rest in self.prefixes[word]:
                label, size, needed, length = self.templates[number]
                # this is a block's first common word, so all others are in the rest of the order
                near = words[max(0, at - length + 1):at + length]
                if len(rest.intersection(near)) >= needed:
                    overlap = most_in_a_block(near, rest, length)
                    if overlap >= needed:
                        found[label] = max(found.get(label, 0.0), overlap / size)
        return found


def most_in_a_block(words: list[bytes], wanted: frozenset[bytes], length: int) -> int:
    """The most different wanted words that stand within ``length`` consecutive words."""
    last: dict[bytes, int] = {}
    most = 0
    for at, word in enumerate(words):
        if word in wanted:
            last[word] = at
            most = max(most, sum(at - seen < length for seen in last.values()))
    return most


def word_frequencies(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for t in batch.iloc[:, 0]:
                found.update(filter(vocabulary.__contains__, alphanumeric_words(t)))
        if found:
            yield pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})

    counts = docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    return {word.encode(): n for word, n in counts.collect()}


def scan(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
         phrases: dict[str, str] = PHRASES, threshold: float = CONTAINMENT) -> Column:
    """Column: the license statements of a text, as a struct.

    ``n_words``; ``n_phrases`` (places where a phrase's words stand together) and the
    word positions ``first_word`` and ``last_word`` of the first and last of them;
    ``phrase_labels``; ``template_labels`` of the templates of which some block holds at
    least the share ``threshold``; ``score``, the largest such share. Words are runs of ASCII letters and digits, A-Z lower-cased, and characters beyond ASCII.

    ``docs`` supplies the word frequencies, counted over all texts. NULL and empty texts
    have no words, labels or positions, and score 0. Repeated rows are scanned alike.
    """
    vocabulary = frozenset(w for _, t in templates for w in alphanumeric_words(t))
    index = TemplateIndex(templates, threshold, word_frequencies(docs, text, vocabulary))
    starts: dict[bytes, list] = {}
    for phrase, label in phrases.items():
        words = alphanumeric_words(phrase)
        starts.setdefault(words[0], []).append((words, label))

    def places(words: list[bytes]) -> Iterator[tuple[int, str]]:
        for first in starts.keys() & set(words):
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                for phrase, label in starts[first]:
                    if words[at:at + len(phrase)] == phrase:
                        yield at, label

    @F.pandas_udf("n_words long, n_phrases long, first_word long, last_word long, "
                  "phrase_labels array<string>, template_labels array<string>, score double")
    def scanned(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for t in batch:
            words = alphanumeric_words(t)
            shares = index.matches(words)
            found = list(places(words))
            at = [p for p, _ in found]
            rows.append((len(words), len(found), min(at, default=None), max(at, default=None),
                         sorted({label for _, label in found}), sorted(shares), max(shares.values(), default=0.0)))
        out = pd.DataFrame(rows, columns=["n_words", "n_phrases", "first_word", "last_word",
                                          "phrase_labels", "template_labels", "score"])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(F.col(text))
