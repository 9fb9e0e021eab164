"""How differently the sources of a language use words.

Every source of a language gets a smoothed share for each common term. Two sources differ
by the sum of their shares' differences over all common terms. Term counts are kept as
sorted arrays of term numbers, cut into blocks of bounded size. A task takes one unordered
pair of sources and one block, and merges the two arrays: terms that both use, that only
one uses and that neither uses are priced from the counts alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.text import written

MIN_DOCUMENTS, SMOOTHING, TOP_TERMS = 30, 5, 50
SHARE_UNITS = 1_000_000_000
HELD_TERMS = 400_000  # distinct terms that a task counts before it hands them on
BLOCK_TERMS = 50_000
STRIDE = 512

_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def terms(text: str) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters and any character beyond ASCII."""
    return text.encode().translate(_LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; one row without a term per group seen."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            size = len(uses) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                pa.array([None, *uses], pa.binary()).cast(pa.string()), pa.array([0, *uses.values()], pa.int64()),
                pa.array([0, *map(docs.__getitem__, uses)], pa.int64())], ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = terms(text)
            uses, docs = held.setdefault((lang, source), (Counter(), Counter()))
            uses.update(words)
            docs.update(set(words))
        if sum(len(uses) for uses, _ in held.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def share(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * count / total) in whole numbers, for a count of at most ``total``.

    Long division by three digits at a time, so nothing overflows below 9 * 10^15 words.
    """
    rest, out = np.asarray(count, np.int64), np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where each number of one sorted array belongs in another.

    The search goes on from where the last stride ended, and doubles its reach until it
    passes the stride's last number, so long stretches of the longer array are skipped.
    """
    out, at = np.empty(len(short), np.int64), 0
    for start in range(0, len(short), STRIDE):
        wanted, reach = short[start:start + STRIDE], STRIDE
        while at + reach < len(long) and long[at + reach] < wanted[-1]:
            reach *= 2
        out[start:start + STRIDE] = at + np.searchsorted(long[at:at + reach + 1], wanted)
        at = int(out[min(start + STRIDE, len(short)) - 1])
    return out


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
               total_a: int, total_b: int, smoothing: int = SMOOTHING) -> tuple[int, int]:
    """Summed share differences over the terms that either of two sources uses, and their number.

    Each source is its sorted term numbers and their counts.
    """
    if len(a[0]) > len(b[0]):
        a, b, total_a, total_b = b, a, total_b, total_a
    at = gallop(a[0], b[0])
    both = np.zeros(len(at), bool)
    inside = at < len(b[0])
    both[inside] = b[0][at[inside]] == a[0][inside]
    other = np.zeros(len(at), np.int64)
    other[both] = b[1][at[both]]
    only_b = np.ones(len(b[0]), bool)
    only_b[at[both]] = False
    apart = np.abs(share(a[1] + smoothing, total_a) - share(other + smoothing, total_b)).sum()
    alone = np.abs(share(b[1][only_b] + smoothing, total_b) - share(np.int64(smoothing), total_a)).sum()
    return int(apart + alone), len(at) + int(only_b.sum())


def _merge(smoothing: int):
    def merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row = (left if len(left) else right).iloc[0]
        empty = (np.empty(0, np.int64), np.empty(0, np.int64))
        a, b = ((np.asarray(x["terms"].iloc[0]), np.asarray(x["counts"].iloc[0])) if len(x) else empty
                for x in (left, right))
        value, seen = difference(a, b, int(row["total_a"]), int(row["total_b"]), smoothing)
        return pd.DataFrame({"lang": [row["lang"]], "a": [row["a"]], "b": [row["b"]], "value": [value], "seen": [seen]})

    return merge


def _share(count: str, total: str) -> F.Column:
    """:func:`share` as an expression over whole-number columns."""
    return F.expr(f"1L + (cast({SHARE_UNITS} as decimal(10,0)) * cast({count} as decimal(19,0))) div cast({total} as decimal(19,0))")


def compare_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                    min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING, top: int = TOP_TERMS) -> DataFrame:
    """How far every two sources of a language are apart, and the terms each source favours.

    A language keeps the terms that at least ``min_documents`` of its documents hold. A
    source's share of a term is 1 + floor(10^9 (count + s) / (words + s * terms)), with s
    the ``smoothing``; words and terms cover kept terms only. Returns lang, source, part,
    item, value and rank (from 1, by falling value, then by item):

    * part ``pair``: item is another source, value the sum of share differences;
    * part ``term``: item is a term of the source with a larger share there than in the
      whole language, value the surplus; the first ``top`` per source.

    NULL in any of the three columns counts as ''. Repeated rows count each time. A source
    without terms is still paired; a language with one source has no pairs, and one
    without kept terms has differences of 0. An empty table gives no rows.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = written(read.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term")
                     .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    kept = written(counts.where("term is not null").groupBy("lang", "term")
                   .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents),
                   "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_words"))
    blocks = math.ceil((sizes.agg(F.max("terms")).first()[0] or 1) / BLOCK_TERMS)
    numbered = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).withColumn(
        "number", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long"))
    used = written(counts.join(numbered.drop("docs"), ["lang", "term"]).drop("docs"), "used-terms")

    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = (counts.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left")
              .join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                      (F.coalesce("words", F.lit(0)) + smoothing * F.coalesce("terms", F.lit(0))).alias("total"),
                      (F.col("lang_words") + smoothing * F.col("terms")).alias("lang_total")))
    groups = written(groups, "source-sizes")

    a = groups.select("lang", F.col("source").alias("a"), "terms", F.col("total").alias("total_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = written(a.join(b, "lang").where("a < b"), "source-pairs")
    pair = F.sort_array(F.collect_list(F.struct("number", "n")))
    vectors = written(used.groupBy("lang", "source", "block").agg(pair.alias("v"))
                      .select("lang", "source", "block", F.col("v.number").alias("terms"), F.col("v.n").alias("counts")),
                      "source-vectors")
    task = ["lang", "a", "b", "block"]
    sides = (pairs.drop("terms").join(vectors.withColumnRenamed("source", side), ["lang", side]) for side in ("a", "b"))
    left, right = (side.toDF(*side.columns).groupBy(*task) for side in sides)  # renamed: one table's columns on both sides
    merged = (left.cogroup(right).applyInPandas(_merge(smoothing), "lang string, a string, b string, value long, seen long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    unused = pairs.withColumn("smoothing", F.lit(smoothing)).withColumn("apart", F.when(
        F.col("terms") > 0, F.abs(_share("smoothing", "total_a") - _share("smoothing", "total_b"))).otherwise(0))
    value = F.coalesce("value", F.lit(0)) + (F.col("terms") - F.coalesce("seen", F.lit(0))) * F.col("apart")
    apart = unused.join(merged, ["lang", "a", "b"], "left").select("lang", "a", "b", value.alias("value"))
    both_ways = apart.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way")).select("lang", "way.*", "value")

    favoured = (used.join(groups.drop("terms"), ["lang", "source"])
                .withColumn("n", F.col("n") + smoothing).withColumn("lang_n", F.col("lang_n") + smoothing)
                .select("lang", "source", F.col("term").alias("item"),
                        (_share("n", "total") - _share("lang_n", "lang_total")).alias("value")).where("value > 0"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (both_ways.withColumn("rank", place).withColumn("part", F.lit("pair")).select(columns)
            .union(favoured.withColumn("rank", place).where(F.col("rank") <= top)
                   .withColumn("part", F.lit("term")).select(columns)))
