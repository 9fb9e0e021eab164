"""Near-duplicates by SimHash: fingerprints, exact comparison in tiles, components.

Distinct fingerprints are cut into tiles by the population counts of their two halves.
Two fingerprints within the radius differ by no more than it in those counts, so only
tile pairs that near each other are compared, every pair exactly, with exclusive-or and
bit counts over whole numpy arrays. Copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import chunks, free_name, written

SHINGLE_WORDS, MAX_BITS = 4, 4
TILE_ROWS = 8192
_BLOCK = 512


def fingerprints(texts: list[str | None], n: int) -> np.ndarray:
    """64-bit SimHash of each text over its ``n``-word shingles, repeats included."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        if len(words) > n:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.append(0, ends[:-n]).tolist()
            found = [xxhash.xxh64_intdigest(joined[a:b], 42)
                     for a, b in zip(starts, (ends[n - 1:] - 1).tolist(), strict=True)]
        else:
            found = [xxhash.xxh64_intdigest(joined, 42)]
        hashes += found
        counts[row] = len(found)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = np.cumsum(counts[full]) - counts[full]
        all_hashes = np.array(hashes, np.uint64)
        for bit in range(64):
            ones = np.add.reduceat((all_hashes >> np.uint64(bit)) & np.uint64(1), starts)
            out[full] |= (2 * ones.astype(np.int64) > counts[full]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(text: str | Column, n: int = SHINGLE_WORDS) -> Column:
    """Column: the SimHash of a text as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer than
    ``n`` words has one shingle, all of it. Whole texts are read, however long.
    """
    @F.pandas_udf("long")
    def hashed(batch: pd.Series) -> pd.Series:
        texts = batch.tolist()
        parts = [fingerprints(texts[part], n).view(np.int64) for part in chunks(texts)]
        return pd.Series(np.concatenate([np.empty(0, np.int64), *parts]))

    return hashed(text)


def tile_links(a: np.ndarray, a_ids: np.ndarray, b: np.ndarray, b_ids: np.ndarray,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs between two tiles; return a forest with the links' components.

    The forest has one link per linked id, to the smallest id of its component, so its
    size does not depend on how many pairs are near.
    """
    ids, place = np.unique(np.concatenate([a_ids, b_ids]), return_inverse=True)
    root = np.arange(len(ids))
    x, y = place[:len(a)], place[len(a):]
    for i in range(0, len(a), _BLOCK):
        for j in range(0, len(b), _BLOCK):
            near = np.bitwise_count(a[i:i + _BLOCK, None] ^ b[None, j:j + _BLOCK]) <= max_bits
            if near.any():
                left, right = np.nonzero(near)
                left, right = x[i + left], y[j + right]
                while (apart := root[left] != root[right]).any():
                    left, right = left[apart], right[apart]
                    u, v = root[left], root[right]
                    np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
                    while (root != root[root]).any():
                        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return ids[linked], ids[root[linked]]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a`` > ``b``) that connect all fingerprints within ``max_bits`` bits.

    ``nodes`` has one row per distinct ``fingerprint`` and its ``id``. Within a tile
    pair only a forest is returned, so a large group of near copies gives a link per
    member and tile pair, not one per pair of members.
    """
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    nodes = nodes.withColumns({"low": F.bit_count(low), "high": F.bit_count(high)})
    cell = F.col("low") * 64 + F.col("high")
    # at most 33 x 33 cells, whatever the number of fingerprints
    parts = {(r["low"], r["high"]): -(-r["count"] // tile_rows)
             for r in nodes.groupBy("low", "high").count().collect()}
    near = [(p[0] * 64 + p[1], parts[p], q[0] * 64 + q[1], parts[q]) for p in parts for q in parts
            if p <= q and abs(p[0] - q[0]) + abs(p[1] - q[1]) <= max_bits]
    spark = nodes.sparkSession
    sizes = spark.createDataFrame([(p[0], p[1], n) for p, n in parts.items()], "low int, high int, parts int")
    tiles = written(
        nodes.join(F.broadcast(sizes), ["low", "high"])
        .groupBy(cell.alias("cell"), F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("id").alias("ids")), "simhash-tiles")
    pairs = (spark.createDataFrame(near, "cell_a int, parts_a int, cell_b int, parts_b int")
             .withColumn("part_a", F.explode(F.sequence(F.lit(0), F.col("parts_a") - 1)))
             .withColumn("part_b", F.explode(F.sequence(F.lit(0), F.col("parts_b") - 1)))
             .where("cell_a < cell_b or part_a <= part_b"))
    for side in "ab":
        pairs = pairs.join(tiles.toDF(*(f"{c}_{side}" for c in tiles.columns)), [f"cell_{side}", f"part_{side}"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                prints_a, ids_a, prints_b, ids_b = (c[row].values.to_numpy() for c in batch.columns)
                found = tile_links(prints_a.view(np.uint64), ids_a, prints_b.view(np.uint64), ids_b, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return pairs.select("prints_a", "ids_a", "prints_b", "ids_b").mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked node, as (``id``, ``component``).

    Each step points all neighbours of a node at the smallest of them, first the larger
    ones and then the smaller ones, until nothing moves: paths become stars in a number
    of steps that grows with the logarithm of their length. Every step is a written
    table, so lost executors repeat one step only.
    """
    links = written(links.select("a", "b"), "links")
    state, before = _state(links), None
    while state != before and state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(small.union(least).distinct(), "links")
        state, before = _state(links), state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    n: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own
    included. NULL and empty texts have fingerprint 0 and are linked like others. Of
    rows that repeat an id, each has the component of its own text; fingerprints with
    the same smallest id are linked. A document without an id has the component of its
    fingerprint, NULL if no document with an id has the same.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                                 fingerprint(F.col(text), n).alias("fingerprint")), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null"), "nodes")
    classes = (nodes.join(components(near_links(nodes, max_bits)), "id", "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                n: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents left when one of each near-duplicate group stays: the smallest id.

    Of rows that repeat that id, one stays. Documents without an id stay too, one for
    each text. Columns are unchanged.
    """
    key, first = free_name(docs, "text_hash"), free_name(docs, "first_of_group")
    stays = (near_duplicates(docs, id_col, text, n, max_bits).where(F.col(id_col) == F.col("component_id"))
             .groupBy(id_col).agg(F.min("text_hash").alias(key)).withColumn(first, F.lit(True)))
    return (docs.withColumn(key, F.xxhash64(text)).join(stays, [id_col, key], "left")
            .where(F.col(first) | F.col(id_col).isNull()).dropDuplicates([id_col, key]).select(docs.columns))
