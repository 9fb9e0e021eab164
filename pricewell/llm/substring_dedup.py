"""Removing word passages that occur more than once anywhere in a corpus.

A suffix starts at every word. Suffixes with the same first words meet in one task, which
sorts them as the leaves of a suffix tree: two neighbours part at an inner node, and a
node as deep as the shortest passage to remove marks a repeat.

Each suffix would have to bring all those words along, so it is not dealt out by its very
first words, but by the rarest-looking short sequence (smallest hash) among them. Equal
passages agree on that, and neighbouring suffixes mostly share it and travel as one piece of
text. Pieces whose sequence occurs once are dropped unsent. Sequences are packed into
groups that fit a task's memory; where one has too many suffixes for a group, the prefix is
lengthened to the whole passage, and then it is enough to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import chunks, free_name, mixed, spaced_words, window_hashes, word_hashes, written

PASSAGE_WORDS, PREFIX_WORDS = 35, 12
GROUP_PIECES = 20_000  # pieces of about 50 words that a task sorts at once
LONG_PREFIX = GROUP_PIECES // 4  # pieces from which a prefix is lengthened


def landmarks(hashes: np.ndarray, passage: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """For each passage by its first word: the smallest hash of ``prefix`` words in it, and their place."""
    short = window_hashes(hashes, prefix)
    count = max(0, len(hashes) - passage + 1)
    lowest, place = short[:count].copy(), np.arange(count)
    for k in range(1, passage - prefix + 1):
        lower = np.flatnonzero(short[k:k + count] < lowest)
        lowest[lower] = short[lower + k]
        place[lower] = lower + k
    return lowest, place


def pieces(texts: list[str | None], passage: int, prefix: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of passages with one landmark: text, its hash, first and last passage (by first word)."""
    split = [spaced_words(t) for t in texts]
    ends = np.cumsum([len(w) for w in split])
    lowest, place = landmarks(word_hashes([w for words in split for w in words]), passage, prefix)
    starts = np.arange(len(place))
    row = np.searchsorted(ends, starts, "right")
    whole = starts + passage <= ends[row] if len(starts) else np.empty(0, bool)
    starts, row, place, lowest = starts[whole], row[whole], place[whole], lowest[whole]
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    last = np.append(new[1:], len(starts)) - 1 if len(new) else new
    before = ends[row] - np.array([len(w) for w in split], np.int64)[row] if len(row) else row
    return zip(row[new].tolist(), lowest[new].view(np.int64).tolist(), (starts - before)[new].tolist(),
               (starts - before)[last].tolist(), strict=True)


def repeated_suffixes(words: list[list[bytes]], passage: int) -> list[np.ndarray]:
    """For each piece: which of its suffixes share their first ``passage`` words with another suffix.

    Sorted suffixes are the leaves of their suffix tree from left to right, and the words
    that two neighbours share are the depth of the node at which they part.
    """
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for piece in words for w in piece], np.int32)
    sizes = np.array([len(piece) - passage + 1 for piece in words])
    first = np.cumsum([0, *map(len, words[:-1])])
    starts = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(flat, passage)[starts])
    order = np.argsort(suffixes.view(f"V{4 * passage}").ravel())
    parted = suffixes[order[1:]] != suffixes[order[:-1]]
    depth = np.where(parted.any(axis=1), parted.argmax(axis=1), passage)
    deep = np.flatnonzero(depth >= passage)
    marked = np.zeros(len(starts), bool)
    marked[order[deep]] = marked[order[deep + 1]] = True
    return np.split(marked, np.cumsum(sizes)[:-1])


def _subtrees(passage: int):
    def repeats(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_suffixes([w.split(b" ") for w in group["words"]], passage)
        rows = [(i, h, first + int(a), first + int(b))
                for i, h, first, marked in zip(group["id"], group["text_hash"], group["first"], found, strict=True)
                for a, b in np.flatnonzero(np.diff(marked, prepend=False, append=False)).reshape(-1, 2)]
        return pd.DataFrame(rows, columns=["id", "text_hash", "start", "end"]).astype(
            {"id": group["id"].dtype, "text_hash": "int64", "start": "int64", "end": "int64"})

    return repeats


def repeated_passages(docs: DataFrame, passage: int, prefix: int, group_pieces: int) -> DataFrame:
    """Passages of ``docs`` (id, text_hash, text) found elsewhere too, as ranges of their first words.

    Where a prefix was lengthened, its whole range comes, and each passage in it that
    occurs ``once`` comes as an exception: these can be told by counting, without a join.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    key = f"id {id_type}, text_hash long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in chunks(texts):
                rows = list(pieces(texts[part], passage, prefix))
                row, *rest = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[part].take(pa.array(row, pa.int64())) for c in (0, 1)),
                     *(pa.array(c, pa.int64()) for c in rest)], ["id", "text_hash", "prefix", "first", "last"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for at, (text, runs) in enumerate(zip(texts, batch.column(3).to_pylist(), strict=True)):
                words = spaced_words(text)
                rows = []
                if any(r["long"] for r in runs):
                    hashes = word_hashes(words)
                    whole, check = (window_hashes(h, passage).view(np.int64).tolist() for h in (hashes, mixed(hashes + np.uint64(1))))
                for r in runs:
                    if r["long"]:
                        rows.append((None, r["first"], None, r["last"], None))
                        rows += [(None, s, None, whole[s], check[s]) for s in range(r["first"], r["last"] + 1)]
                    else:
                        rows.append((r["prefix"], r["first"], b" ".join(words[r["first"]:r["last"] + passage]), None, None))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                same = pa.array([at] * len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same),
                     *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["id", "text_hash", "prefix", "first", "words", "whole", "check"])

    cuts = written(docs.mapInArrow(cut, f"{key}, prefix long, first long, last long"), "suffix-pieces")
    often = written(cuts.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-prefixes")
    long = F.col("n") > group_pieces // 4
    groups = 1 + (often.where(~long).agg(F.sum("n")).first()[0] or 0) // group_pieces
    runs = (cuts.join(often, "prefix").groupBy(F.col("id").alias("i"), F.col("text_hash").alias("h"))
            .agg(F.collect_set(F.struct("prefix", "first", "last", long.alias("long"))).alias("runs")))
    chosen = docs.join(runs, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h")))
    suffixes = written(chosen.select("id", "text_hash", "text", "runs").mapInArrow(
        sent, f"{key}, prefix long, first long, words binary, whole long, check long"), "suffixes")

    short = (suffixes.where("words is not null").groupBy(F.pmod("prefix", F.lit(groups)).alias("group"))
             .applyInPandas(_subtrees(passage), f"{key}, start long, end long"))
    # a lengthened prefix's range comes without a check, its passages follow one by one
    lengthened = (suffixes.where("words is null and check is null")
                  .select("id", "text_hash", F.col("first").alias("start"), (F.col("whole") + 1).alias("end")))
    once = (suffixes.where("check is not null").groupBy("whole", "check")
            .agg(F.count(F.lit(1)).alias("n"), *(F.min(c).alias(c) for c in ("id", "text_hash", "first"))).where("n = 1")
            .select("id", "text_hash", F.col("first").alias("start"), (F.col("first") + 1).alias("end")))
    return short.union(lengthened).withColumn("once", F.lit(False)).union(once.withColumn("once", F.lit(True)))


def _without(passage: int):
    def without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        """The words outside all repeated passages, joined by spaces."""
        out = []
        for text, spans in zip(texts.tolist(), ranges.tolist(), strict=True):
            words = spaced_words(text)
            size = len(words)
            if spans is not None and len(spans):
                repeated = np.zeros(size, np.int64)
                for span in sorted(spans, key=lambda s: s["once"]):
                    repeated[span["start"]:span["end"]] = not span["once"]
                so_far = np.append(0, np.cumsum(repeated))
                at = np.arange(size)
                words = [words[i] for i in np.flatnonzero(so_far[at + 1] == so_far[np.maximum(at + 1 - passage, 0)])]
            out.append((None if text is None else b" ".join(words).decode(), size, size - len(words)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return without


def remove_repeated_passages(docs: DataFrame, into: str = "passages", id_col: str = "doc_id", text: str = "text",
                             passage: int = PASSAGE_WORDS, prefix: int = PREFIX_WORDS,
                             group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Texts without the words that lie in a passage found elsewhere, in the same text or another.

    A passage is ``passage`` consecutive words; words are runs without ASCII white space,
    compared as they are. All occurrences go, the first one too. Which passages repeat
    is judged on the given texts, not on what is left of them. ``text`` becomes the
    remaining words joined by one space, and column ``into`` holds ``n_words`` (before) and
    ``n_removed``.

    NULL texts stay NULL and have no words; texts shorter than a passage lose nothing.
    Repeated rows repeat each other, so nothing is left of those that are long enough.
    Ids may be NULL or repeated. Other columns stay; one already named ``into`` is replaced.
    """
    hash_col, spans, result = (free_name(docs, n) for n in ("text_hash", "word_ranges", "without"))
    found = repeated_passages(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")),
                              passage, prefix, group_pieces)
    ranges = found.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end", "once")).alias(spans))
    ranges = ranges.withColumnsRenamed({"id": (other := free_name(docs, "range_id")), "text_hash": hash_col})
    joined = docs.join(ranges, docs[id_col].eqNullSafe(ranges[other]) & (F.xxhash64(docs[text]) == ranges[hash_col]), "left")
    without = F.pandas_udf(_without(passage), "text string, n_words long, n_removed long").asNondeterministic()
    cut = joined.select(*(docs[c] for c in docs.columns), without(docs[text], F.col(spans)).alias(result))
    return cut.select(*(F.col(result)["text"].alias(c) if c == text else F.col(c) for c in docs.columns if c != into),
                      F.struct(F.col(result)["n_words"], F.col(result)["n_removed"]).alias(into))
