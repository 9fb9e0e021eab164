"""Removing passages that repeat across documents, by winnowing over line hashes.

Each run of lines long enough to matter has a hash; of all such runs inside a longer
stretch, the one with the smallest hash is its fingerprint. Two documents that share a
stretch of lines therefore share a fingerprint, though few runs are fingerprints. Around
every later occurrence of a fingerprint, as many lines are deleted each way as any earlier
occurrence has too. These are found without comparing pairs: whatever lines follow a
fingerprint, the first place that has them owns them, and all other places repeat them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pricewell.llm.text import free_name, powers, written

RUN_WORDS, STRETCH_WORDS = 25, 50
_PRINTS = "hash long, line int, lines int, before array<long>, after array<long>"


def reach(ends: np.ndarray, words: int) -> np.ndarray:
    """For each line, the first line at which a run from it has ``words`` words; else their number.

    ``ends`` holds the running total of words after each line.
    """
    return np.searchsorted(ends, np.append(0, ends[:-1]) + words, "left")


def running_hashes(hashes: np.ndarray) -> list[int]:
    """For each element, a hash of all elements up to it."""
    return np.cumsum(hashes.view(np.uint64) * powers(len(hashes)), dtype=np.uint64).view(np.int64).tolist()


def fingerprints(text: str | None, run_words: int, stretch_words: int) -> list[tuple]:
    """The fingerprints of a text: hash, first line, number of lines, running hashes around.

    A stretch starts at every line and ends with the line that brings it to
    ``stretch_words`` words. Ties keep the first run. The running hashes of the lines
    before (nearest first) and after reach as far as the next fingerprint can be.
    """
    lines = [x.strip() for x in (text or "").encode().split(b"\n")]
    ends = np.cumsum([len(x.split()) for x in lines])
    if ends[-1] < stretch_words:
        return []
    hashes = np.array([xxhash.xxh64_intdigest(x) for x in lines], np.uint64).view(np.int64)
    last, stretch = reach(ends, run_words), reach(ends, stretch_words)
    starts = [i for i in range(len(lines)) if last[i] < len(lines) and lines[i]]
    runs = {i: xxhash.xxh64_intdigest(hashes[i:last[i] + 1].tobytes()) for i in starts}
    chosen, low = set(), 0
    window: list[int] = []  # starts of runs in the stretch, by rising hash: the minimum is first
    for i in range(len(lines)):
        if stretch[i] >= len(lines):
            break
        while low < len(lines) and last[low] <= stretch[i]:
            if low in runs:
                while window and runs[window[-1]] > runs[low]:
                    window.pop()
                window.append(low)
            low += 1
        while window and window[0] < i:
            window.pop(0)
        if window:
            chosen.add(window[0])
    out = []
    for i in sorted(chosen):
        end = int(last[i]) + 1
        back = int(np.searchsorted(ends, ends[i - 1] - stretch_words, "left")) if i else 0
        ahead = int(np.searchsorted(ends, ends[end - 1] + stretch_words, "left")) + 1
        out.append((np.uint64(runs[i]).view(np.int64).item(), i, end - i,
                    running_hashes(hashes[back:i][::-1]), running_hashes(hashes[end:ahead])))
    return out


def repeated_lines(docs: DataFrame, id_col: str, text: str, run_words: int, stretch_words: int) -> DataFrame:
    """Line ranges to delete, by id and text hash: what any earlier place has around each fingerprint."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, h, *f) for i, h, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for f in fingerprints(t, run_words, stretch_words)]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                     pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["id", "text_hash", "hash", "line", "lines", "before", "after"])

    prints = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text))
                     .mapInArrow(select, f"id {id_type}, text_hash long, {_PRINTS}"), "line-prints")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "line")
    repeated = (prints.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("hash"))
    found = prints.join(repeated, "hash")

    def levels(side: str) -> Column:
        """The first 1, 2, ... lines on one side of a fingerprint."""
        return F.transform(side, lambda key, i: F.struct(F.lit(side).alias("side"), (i + 1).alias("n"), key.alias("key")))

    itself = F.array(F.struct(F.lit("").alias("side"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("key")))
    owners = (found.select("hash", place.alias("place"), F.explode(F.concat(itself, levels("before"), levels("after"))).alias("level"))
              .groupBy("hash", "level").agg(F.min("place").alias("place")))
    # a place that owns some lines owns all longer runs from there, so the shortest tells how far others go
    new = owners.groupBy("hash", "place").agg(*(
        F.min(F.when(F.col("level.side") == side, F.col("level.n"))).alias(f"new_{side or 'itself'}") for side in ("", "before", "after")))
    new = new.select(F.col("hash").alias("h"), F.col("place.id").alias("i"), F.col("place.text_hash").alias("t"),
                     F.col("place.line").alias("l"), "new_itself", "new_before", "new_after")
    same = (F.col("hash") == F.col("h")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("t")) & (F.col("line") == F.col("l"))

    def shared(side: str) -> Column:
        """How many lines on one side an earlier place has as well."""
        return F.coalesce(F.col(f"new_{side}") - 1, F.size(side))

    return (found.join(new, same, "left").where("new_itself is null")
            .select("id", "text_hash", (F.col("line") - shared("before")).alias("start"),
                    (F.col("line") + F.col("lines") + shared("after")).alias("end")))


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed_lines", IntegerType()),
                          StructField("removed_words", IntegerType())]))
def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Texts without the given line ranges."""
    out = []
    for text, spans in zip(texts.tolist(), ranges.tolist(), strict=True):
        if text is None or spans is None or not len(spans):
            out.append((text, 0, 0))
            continue
        lines = text.split("\n")
        gone = np.zeros(len(lines) + 1, np.int64)
        for span in spans:
            gone[span["start"]] += 1
            gone[span["end"]] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        removed = [x for x, g in zip(lines, gone, strict=True) if g]
        out.append(("\n".join(x for x, g in zip(lines, gone, strict=True) if not g), len(removed),
                    sum(len(x.encode().split()) for x in removed)))
    return pd.DataFrame(out, columns=["text", "removed_lines", "removed_words"])


def remove_repeated_lines(docs: DataFrame, into: str = "repeats", id_col: str = "doc_id", text: str = "text",
                          run_words: int = RUN_WORDS, stretch_words: int = STRETCH_WORDS) -> DataFrame:
    """Texts without the line runs that an earlier document, or place, already has.

    Any run of whole lines with ``stretch_words`` words or more that some earlier text has
    is deleted whole; runs from ``run_words`` words on may be. The first occurrence, by id and
    then line, stays whole. Lines are compared without surrounding white space. Column
    ``into`` says how many lines and words went; ``text`` may be left empty.

    NULL texts stay NULL. Rows that repeat both id and text are one document: they are
    treated alike. Documents without an id come last. Other columns are unchanged.
    """
    key, spans, result = (free_name(docs, n) for n in ("text_hash", "line_ranges", "without"))
    ranges = (repeated_lines(docs, id_col, text, run_words, stretch_words).distinct()
              .groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias(spans)))
    ranges = ranges.withColumnsRenamed({"id": (other := free_name(docs, "range_id")), "text_hash": key})
    joined = docs.join(ranges, docs[id_col].eqNullSafe(ranges[other]) & (F.xxhash64(docs[text]) == ranges[key]), "left")
    once = _without.asNondeterministic()  # else a filter on the result would run it a second time
    cleaned = joined.select(*(docs[c] for c in docs.columns), once(docs[text], F.col(spans)).alias(result))
    return cleaned.select(*(F.col(result)["text"].alias(c) if c == text else F.col(c) for c in docs.columns if c != into),
                          F.struct(F.col(result)["removed_lines"].alias("lines"),
                                   F.col(result)["removed_words"].alias("words")).alias(into))
