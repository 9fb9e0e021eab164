"""Token counts under a byte-level BPE vocabulary with word ends.

Distinct pre-tokens are held together as one ragged array of symbols. Each step finds
every sequence's lowest-ranked adjacent pair and merges it in all sequences at once;
sequences without a mergeable pair leave the array, and the symbols that survive are
their token count.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import chunks

NO_PAIR = np.iinfo(np.int64).max
CACHED_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class MergeTable:
    """The merge rules, split pattern and special strings of a tokenizer file (JSON)."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.pattern = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"]
                            if p["type"] == "Split")
        self.special = [t["content"] for t in definition["added_tokens"]]

    @classmethod
    def read(cls, path: str) -> MergeTable:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_PAIR`` where the two never merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_PAIR)

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty word once no pair can merge."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        out = lengths.copy()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        rank = np.append(self.ranks(symbols[:-1], symbols[1:]), NO_PAIR)
        rank[ends] = NO_PAIR
        which = np.arange(len(words))
        while len(which):
            lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            going = lowest < NO_PAIR
            out[which[~going]] = lengths[~going]
            stay = np.repeat(going, lengths)
            symbols, rank, which, lengths = symbols[stay], rank[stay], which[going], lengths[going]
            if not len(which):
                break
            hit = rank == np.repeat(lowest[going], lengths)
            place = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - first) % 2 == 0  # of overlapping pairs (a a a), the leftmost merges
            symbols[hit] = self.merged[rank[hit]]
            keep = ~np.append(False, hit[:-1])
            lengths = lengths - np.add.reduceat(hit.astype(np.int64), np.cumsum(lengths) - lengths)
            symbols, rank, made = symbols[keep], rank[keep], hit[keep]
            ends = np.cumsum(lengths) - 1
            changed = made | np.append(made[1:], False)
            changed[ends] = False
            rank[ends] = NO_PAIR
            again = np.flatnonzero(changed)
            rank[again] = self.ranks(symbols[again], symbols[again + 1])
        return out


class TokenCounter:
    """Counts the tokens of whole texts; keeps the counts of words seen lately."""

    def __init__(self, table: MergeTable):
        self.table, self.known = table, {}
        self.split = regex.compile(table.pattern)
        self.special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def pieces(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many special strings it holds."""
        parts = self.special.split(text) if self.special else [text]
        words: list[str] = []
        for part in parts:
            # capital sigma has a position-dependent lower case in Python only
            words += self.split.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words, len(parts) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.pieces(t or "") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({w for words, _ in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, self.table.count(new).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) + special for words, special in split]


def token_count(spark: SparkSession, text: str | Column, tokenizer_path: str) -> Column:
    """Column: tokens of ``text`` under the tokenizer file, without added special tokens.

    Special strings inside a text count one token each. NULL and empty texts have 0
    tokens. Texts are never cut. The file is read once here; its fixed-size merge
    table is broadcast, so executors need not hold the file.
    """
    table = spark.sparkContext.broadcast(MergeTable.read(tokenizer_path))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(table.value)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([n for part in chunks(texts) for n in counter.count(texts[part])], dtype="int64")

    return counted(text)
