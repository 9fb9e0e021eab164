"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers cut the same bytes, so their tokens fall into groups that begin and end at
the same offsets. Most groups are one token each, in long stretches at a constant index
shift. The aligner probes along that diagonal with doubling steps, resolves the irregular
group at its end token by token, and goes on at the new shift.

How often two tokens are linked is counted over all documents. Few pairs make up most
links, so those are looked up in a broadcast table of proven size; the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import chunks, written
from pricewell.llm.token_counts import byte_symbols

# How byte-level BPE splits text before it merges: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PROBE = 16
BATCH_CHARS = 500_000
COMMON_PAIRS = 500_000
_COLUMNS = {"id": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
            "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}


def aligned(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups of two tokenizations of the same bytes: the token indexes at which each ends.

    ``a`` and ``b`` hold the rising byte offsets at which the tokens end; the last ones are
    equal. Returns rows (end in a, end in b), one per group.
    """
    left, right = a.astype("<i8").tobytes(), b.astype("<i8").tobytes()
    ends_a, ends_b, last = a.tolist(), b.tolist(), len(a)
    ends_b.append(-1)  # equals no offset
    stretches: list[int] = []  # of groups on one diagonal: the first one's end in a, in b, their number
    i = j = 0
    while i < last:
        start, step = i, PROBE
        while left[8 * i:8 * (i + step)] == right[8 * j:8 * (j + step)] and i + step <= last:
            i, j, step = i + step, j + step, 2 * step
        while step > PROBE:  # the stretch ends within the last step
            step //= 2
            if left[8 * i:8 * (i + step)] == right[8 * j:8 * (j + step)] and i + step <= last:
                i, j = i + step, j + step
        while i < last and ends_a[i] == ends_b[j]:
            i, j = i + 1, j + 1
        if i > start:
            stretches += (start + 1, j - i + start + 1, i - start)
        if i < last:
            while (here := ends_a[i]) != (there := ends_b[j]):
                if here < there:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            stretches += (i, j, 1)
    first_a, first_b, size = np.fromiter(stretches, np.int64, len(stretches)).reshape(-1, 3).T
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.stack([np.repeat(first_a, size) + within, np.repeat(first_b, size) + within], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens within a group, as ``a << 32 | b``: distinct pairs and how often each comes."""
    sizes = np.diff(groups, axis=0, prepend=0)
    links = sizes[:, 0] * sizes[:, 1]
    place = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    width = np.repeat(sizes[:, 1], links)
    first = np.repeat(groups - sizes, links, axis=0)
    return np.unique((a[first[:, 0] + place // width] << 32) | b[first[:, 1] + place % width], return_counts=True)


@dataclass
class Vocabulary:
    """A tokenizer's entries as bytes, and as decimal ids followed by each separator."""

    entries: list[bytes]
    within: str = ","
    after: str = ";"

    def __post_init__(self) -> None:
        self.lengths = np.array([len(e) for e in self.entries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.entries), np.uint8)
        self.texts = np.array([[f"{i}{self.within}" for i in range(len(self.entries))],
                               [f"{i}{self.after}" for i in range(len(self.entries))]], object)

    def ends(self, ids: np.ndarray, data: bytes) -> np.ndarray | None:
        """The byte offset at which each token ends; None if the tokens don't make up ``data``."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if ends[-1] != len(data):
            return None
        made = self.bytes[np.arange(len(data)) + np.repeat(self.starts[ids] - ends + lengths, lengths)]
        return ends if made.tobytes() == data else None


def groups_text(a: np.ndarray, b: np.ndarray, groups: np.ndarray, vocab_a: Vocabulary, vocab_b: Vocabulary) -> str:
    """Groups as text: ids joined by commas, the two sides by a bar, groups by semicolons."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[groups[:, 0] - 1] = last_b[groups[:, 1] - 1] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + np.append(0, groups[:, 1])[group_a]] = vocab_a.texts[last_a, a]
    out[np.arange(len(b)) + groups[:, 0][group_b]] = vocab_b.texts[last_b, b]
    return "".join(out.tolist())[:-1]


class Aligner:
    """Two tokenizers, from the contents of their files, and the alignment of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        values = {s: i for i, s in enumerate(byte_symbols())}
        definition = json.loads(byte_level)
        special = {t["id"] for t in definition["added_tokens"]}
        entries = {i: bytes(map(values.__getitem__, s)) for s, i in definition["model"]["vocab"].items() if i not in special}
        # ids rise in the order of the merges, so they serve as ranks
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={},
                                   mergeable_ranks={e: i for i, e in entries.items()})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.vocab_a = Vocabulary([entries.get(i, b"") for i in range(max(entries) + 1)], after="|")
        self.vocab_b = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                   for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]])

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens of both, groups, links, digest, distinct pairs and their numbers."""
        found = iter(self.b.encode([t for t in texts if t], num_threads=1))
        for text in texts:
            yield (text and self.row(" " + text, next(found))) or (0, 0, 0, 0, "", [], [])

    def row(self, text: str, b: list[int]) -> tuple | None:
        data = text.encode()
        ids_a = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        ids_b = np.fromiter(b, np.int64, len(b))
        ends_a, ends_b = self.vocab_a.ends(ids_a, data), self.vocab_b.ends(ids_b, data)
        if ends_a is None or ends_b is None:
            return None
        groups = aligned(ends_a, ends_b)
        pairs, times = linked_pairs(ids_a, ids_b, groups)
        digest = hashlib.sha256(groups_text(ids_a, ids_b, groups, self.vocab_a, self.vocab_b).encode()).hexdigest()
        return len(ids_a), len(b), len(groups), int(times.sum()), digest, pairs, times


def _align(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in chunks(texts, BATCH_CHARS):
                columns = zip(*aligner.rows(texts[part]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids[part], *(pa.array(list(c), t) for c, t in zip(columns, list(_COLUMNS.values())[1:], strict=True))],
                    list(_COLUMNS))

    return align


def _common(spark: SparkSession, table: DataFrame):
    """Column function: sums over a document's common pairs, and the pairs that are not common."""
    known = table.orderBy("pair").toPandas()
    shared = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))

    @F.pandas_udf("count_sum long, n_best long, pairs array<long>, times array<int>")
    def looked_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        keys, n, best = shared.value
        out = []
        for p, t in zip(pairs, times, strict=True):
            at = np.searchsorted(keys, p)
            hit = at < len(keys)
            hit[hit] = keys[at[hit]] == p[hit]
            at, found = at[hit], t[hit].astype(np.int64)
            out.append((int(n[at] @ found), int(best[at] @ found), p[~hit], t[~hit]))
        return pd.DataFrame(out, columns=["count_sum", "n_best", "pairs", "times"])

    return looked_up


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text: str = "text",
                 common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of two tokenizers in every text, and rate the links by the whole corpus.

    ``byte_level_path`` is a byte-level BPE file (JSON) and ``piece_path`` a piece model
    that puts a space before each text; the first tokenizer gets that space too. Both
    files are read here and sent to the tasks. Special strings in texts are plain text.

    Returns the id and, per row: ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``, the
    pairs of tokens that share a group; ``n_best``, links to the partner that the first
    token has in most documents (ties included); ``count_sum``, over all links, of the
    documents that hold such a link; and ``groups_sha256`` of the groups as text.

    Texts that are NULL or empty, or that a tokenizer does not give back byte for byte, have
    no tokens: zeros and an empty digest. Repeated rows are documents of their own. Texts
    are never cut. At most ``common_pairs`` pairs are broadcast.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>")
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(_align(files), schema)
                   .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts.withColumn("a", F.shiftright("pair", 32)), "token-pairs")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    # No more than common_pairs pairs can each have that share of all occurrences.
    share = (counts.agg(F.sum("n")).first()[0] or 0) // common_pairs + 1
    common = _common(spark, rated.where(F.col("n") >= share))
    looked_up = written(rows.select("row", common("pairs", "times").alias("r")).select("row", "r.*"), "common-pairs")
    rest = (looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times")
            .join(rated.where(F.col("n") < share), F.col("pairs") == F.col("pair"))
            .select("row", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best") * F.col("times")).alias("n_best")))
    sums = (looked_up.select("row", "count_sum", "n_best").union(rest)
            .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return rows.drop("pairs", "times").join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
