"""Finding and removing benchmark passages in training texts.

The benchmark's word windows are few enough to broadcast as a set of hashes. Every
text is scanned once for windows in that set; each hit is verified word by word against
the benchmark before it counts. A benchmark larger than one broadcast is scanned in
blocks, one broadcast at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import alphanumeric_words, chunks, free_name, window_hashes, word_hashes, written

WINDOW_WORDS = 13
BROADCAST_WINDOWS = 500_000  # about 250 bytes each in a worker
RESULT = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


class PassageSet:
    """The word windows of benchmark items, by hash, with the words to verify hits."""

    def __init__(self, items: list[tuple[object, str]], n: int):
        self.passages: dict[int, dict[int, list[tuple]]] = {}
        for item, text in items:
            words = alphanumeric_words(text)
            size = min(n, len(words))
            if size:
                found = self.passages.setdefault(size, {})
                for i, h in enumerate(window_hashes(word_hashes(words), size).tolist()):
                    found.setdefault(h, []).append((item, words, i))
        self.hashes = {size: np.sort(np.fromiter(found, np.uint64, len(found)))
                       for size, found in self.passages.items()}

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, list, list]]:
        """Per text: its number of words, the merged spans of hit words, the items hit."""
        split = [alphanumeric_words(t) for t in texts]
        ends = np.cumsum([len(w) for w in split])
        words = [w for text in split for w in text]
        hashes = word_hashes(words)
        hits: dict[int, list] = {}
        for size, known in self.hashes.items():
            windows = window_hashes(hashes, size)
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            for i in np.flatnonzero(known[at] == windows).tolist():
                row = int(np.searchsorted(ends, i, "right"))
                items = {item for item, passage, k in self.passages[size][int(windows[i])]
                         if passage[k:k + size] == words[i:i + size]}
                if items and i + size <= ends[row]:
                    start = i - int(ends[row]) + len(split[row])
                    hits.setdefault(row, []).append((start, start + size, items))
        for row, text in enumerate(split):
            found = sorted(hits.get(row, ()), key=lambda h: h[:2])
            yield len(text), merged_spans([h[:2] for h in found]), sorted(
                {str(i) for h in found for i in h[2] if i is not None})


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanned(text: Column, passages) -> Column:
    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            rows = [r for part in chunks(texts) for r in passages.value.scan(texts[part])]
            yield pd.DataFrame({
                "n_words": pd.Series([r[0] for r in rows], dtype="int64"),
                "spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
                "items": [r[2] for r in rows]})

    return scan(text)


def mark_passages(docs: DataFrame, benchmark: DataFrame, into: str = "passages", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", n: int = WINDOW_WORDS,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Add column ``into``: the benchmark passages that each text contains.

    It is a struct of ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark
    window), ``items`` (distinct ids of the items hit, as sorted strings) and
    ``contaminated`` (some word is hit, and at least one in twenty). A window is ``n``
    consecutive words of an item; a shorter item is one window. A word is a run of
    ASCII letters, digits or any character beyond ASCII, with A-Z lower-cased.

    NULL and empty texts have no words and are clean. Items without words are ignored;
    the words of an item without an id count as hit, though no id is listed. Repeated
    items count once. ``docs`` keeps its rows and columns; a column already named
    ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // 2 // broadcast_windows  # a window starts at a word: a letter and a separator at least
    held = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        passages = spark.sparkContext.broadcast(PassageSet([tuple(r) for r in part.toLocalIterator()], n))
        held.append(free_name(docs, f"passages_{block}"))
        docs = docs.withColumn(held[-1], _scanned(F.col(text), passages))
        if blocks > 1:  # one broadcast at a time in the workers' memory
            docs = written(docs, "passages")
    words = F.array_distinct(F.flatten(F.concat(*(
        F.transform(F.col(h)["spans"], lambda s: F.sequence(s["start"], s["end"] - 1)) for h in held))))
    found = F.array_sort(F.array_distinct(F.concat(*(F.col(h)["items"] for h in held))))
    n_words, n_hit = F.col(held[0])["n_words"], F.size(words).cast("long")
    return docs.withColumn(into, F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), found.alias("items"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"))).drop(*held)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    mark = free_name(docs, "passages")
    return mark_passages(docs, benchmark, into=mark, **options).where(~F.col(mark)["contaminated"]).drop(mark)
