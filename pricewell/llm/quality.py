"""Quality rules: text statistics and n-gram perplexity within a band per language.

The language model is a modified Kneser-Ney model over 4 characters (UTF-16 units), one
per language, counted by Spark over every different text. All n-grams are kept, as sorted blocks of
n-gram codes with their probabilities. Tasks read the blocks that their texts need and hold
a few at a time, so memory does not grow with the corpus. Each language's perplexity band follows from its own
documents, so texts far outside what the language looks like are rejected.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import chunks, free_name, spaced_words, window_hashes, word_hashes, written

ORDER = 4
BLOCK_ENTRIES, HELD_BLOCKS = 500_000, 16
FLOOR = 1.0 / (1 << 16)  # every UTF-16 unit is possible
BAND_WIDTH = 3.0
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5
_HELD_GRAMS = 1_000_000
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")


def text_statistics(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines, repeated words.

    A word is a run without ASCII white space. A line counts as repeated if it has a word
    and equals an earlier line; a word, if it is in a 3-word window that the text has
    twice or more. NULL has none of them.
    """
    encoded = [(t or "").encode() for t in texts]
    split = [t.split() for t in encoded]
    n_words = np.array([len(w) for w in split], np.int64)
    data = np.frombuffer(b"".join(encoded) + b" ", np.uint8)
    bounds = np.cumsum([0, *map(len, encoded)])

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[bounds])

    dup_lines = np.zeros(len(texts), np.int64)
    for row, text in enumerate(encoded):
        if b"\n" in text:
            lines = [x for x in text.split(b"\n") if x.split(None, 1)]
            dup_lines[row] = len(lines) - len(set(lines))
    doc = np.repeat(np.arange(len(texts)), n_words)
    windows = window_hashes(word_hashes([w for words in split for w in words]), 3)
    inside = np.flatnonzero(doc[:len(windows)] == doc[2:]) if len(windows) else np.empty(0, np.int64)
    keys = windows[inside] ^ (doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by_key = np.argsort(keys)
    same = np.diff(keys[by_key]) == 0
    repeated = inside[by_key[np.append(same, False) | np.append(False, same)]] if len(keys) else inside
    hit = np.zeros(len(doc), bool)
    for k in range(3):
        hit[repeated + k] = True
    return {"n_words": n_words, "word_chars": total(((data & 0xC0) != 0x80) & ~_BLANK[data]),
            "n_symbols": total(_SYMBOLS[data]), "n_dup_lines": dup_lines,
            "n_repeat_words": np.bincount(doc[hit], minlength=len(texts)).astype(np.int64)}


def character_grams(text: str | None) -> np.ndarray:
    """Every 4 consecutive UTF-16 units as one number; the start is padded with zeros."""
    units = np.frombuffer(("\0" * (ORDER - 1) + (text or "")).encode("utf-16-le"), np.uint16).astype(np.uint64)
    out = units[:len(units) - ORDER + 1].copy()
    for k in range(1, ORDER):
        out = (out << np.uint64(16)) | units[k:len(units) - ORDER + 1 + k]
    return out


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences of every 4-gram per language, over all texts: (``lang``, ``gram``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list] = {}

        def merged(language: str | None) -> tuple[np.ndarray, np.ndarray]:
            grams, place = np.unique(np.concatenate([g for g, _ in held[language]]), return_inverse=True)
            return grams, np.bincount(place, np.concatenate([n for _, n in held[language]])).astype(np.int64)

        def flushed() -> Iterator[pa.RecordBatch]:
            for language in held:
                grams, n = merged(language)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts):
                by_lang: dict[str | None, list] = {}
                for t, language in zip(texts[part], langs[part], strict=True):
                    by_lang.setdefault(language, []).append(character_grams(t))
                for language, grams in by_lang.items():
                    held.setdefault(language, []).append(np.unique(np.concatenate(grams), return_counts=True))
                    if len(held[language]) >= 8:
                        held[language] = [merged(language)]
                if sum(len(g) for parts in held.values() for g, _ in parts) > _HELD_GRAMS:
                    yield from flushed()
        yield from flushed()

    return (docs.select(F.col(text), F.col(lang).cast("string"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounted(grams: DataFrame) -> DataFrame:
    """Modified Kneser-Ney weights of one order: own probability and back-off of the context.

    Discounts for counts 1, 2 and 3 or more follow from how many n-grams of the language
    occur 1 to 4 times. Where these are too few to tell, the discount is a half.
    """
    per_language = grams.groupBy("lang").agg(
        *(F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in range(1, 5)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    for k in (1, 2, 3):
        d = k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))
        per_language = per_language.withColumn(f"d{k}", F.when(d.between(0.01, k - 0.01), d).otherwise(0.5))
    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    weighed = (grams.join(F.broadcast(per_language.select(F.col("lang").alias("l"), "d1", "d2", "d3")),
                          F.col("lang").eqNullSafe(F.col("l")))
               .select("lang", "gram", "n", discount.alias("discount"), F.shiftrightunsigned("gram", 16).alias("context")))
    contexts = weighed.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("discount").alias("spared"))
    c = contexts.toDF("l", "c", "total", "spared")
    return weighed.join(c, F.col("lang").eqNullSafe(F.col("l")) & (F.col("context") == F.col("c"))).select(
        "lang", "gram", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own"),
        (F.col("spared") / F.col("total")).alias("backoff"))


class SortedValues:
    """Values by key, in sorted blocks that are sent to executors one by one and read when needed."""

    def __init__(self):
        self.first: list[int] = []
        self.blocks: list[Broadcast] = []

    def add(self, first: int, block: Broadcast) -> None:
        """Append a block; blocks come in the order of their keys."""
        self.first.append(first)
        self.blocks.append(block)

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the wanted keys (0 if absent), and which are there."""
        out, known = np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        place = np.searchsorted(np.array(self.first, np.int64), wanted, "right") - 1
        for number in np.unique(place[place >= 0]):
            rows = np.flatnonzero(place == number)
            keys, values = _block(self.blocks[number])
            at = np.minimum(np.searchsorted(keys, wanted[rows]), len(keys) - 1)
            known[rows] = keys[at] == wanted[rows]
            out[rows] = np.where(known[rows], values[at], 0.0)
        return out, known


_held: OrderedDict[int, tuple[Broadcast, np.ndarray, np.ndarray]] = OrderedDict()


def _block(block: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a block; only the blocks used last stay in memory."""
    found = _held.pop(id(block), None)
    if found is None or found[0] is not block:
        keys, values = block.value
        if hasattr(block, "_path"):  # it can be read again from there
            vars(block).pop("_value", None)
        found = (block, np.frombuffer(keys, np.int64), np.frombuffer(values, np.float64))
    _held[id(block)] = found
    if len(_held) > HELD_BLOCKS:
        _held.popitem(last=False)
    return found[1:]


class LanguageModel:
    """One language's interpolated log-probabilities and back-off weights, by order."""

    def __init__(self):
        self.logp = [SortedValues() for _ in range(ORDER)]
        self.backoff = [SortedValues() for _ in range(ORDER)]

    def score(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of the last unit of each n-gram given the ones before it."""
        if order == 0:
            return np.full(len(grams), np.log(FLOOR))
        grams = grams & np.uint64((1 << 16 * order) - 1)
        out, known = self.logp[order - 1].look_up(grams.view(np.int64))
        rest = np.flatnonzero(~known)
        if len(rest):
            weight, _ = self.backoff[order - 1].look_up((grams[rest] >> np.uint64(16)).view(np.int64))
            out[rest] = weight + self.score(grams[rest], order - 1)
        return out


def _interpolated(weighed: DataFrame, lower: DataFrame | None, order: int) -> DataFrame:
    """Probability ``p`` of every n-gram of one order, given those of the order below."""
    if lower is None:
        return weighed.withColumn("p", F.col("own") + F.col("backoff") * FLOOR)
    shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))
    below = lower.select(F.col("lang").alias("l"), F.col("gram").alias("g"), F.col("p").alias("below"))
    return (weighed.join(below, F.col("lang").eqNullSafe(F.col("l")) & (shorter == F.col("g")))
            .select("lang", "gram", "own", "backoff", (F.col("own") + F.col("backoff") * F.col("below")).alias("p")))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows (lang, level, key, value) as blocks of keys and values."""
    held: list[pd.DataFrame] = []

    def flushed() -> pd.DataFrame:
        rows = [(None if pd.isna(lang) else lang, level, part["key"].iloc[0], part["key"].to_numpy(np.int64).tobytes(),
                 part["value"].to_numpy(np.float64).tobytes())
                for (lang, level), part in pd.concat(held).groupby(["lang", "level"], dropna=False, sort=False)]
        held.clear()
        return pd.DataFrame(rows, columns=["lang", "level", "first", "keys", "values"])

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= BLOCK_ENTRIES:
            yield flushed()
    if held:
        yield flushed()


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str | None, LanguageModel]:
    """Models by language, counted over the different texts of ``docs``.

    Texts without a language share a model. Copies count once, else a text with many would
    seem more like its language than any other. Every n-gram is kept. The driver handles
    one block of them at a time.
    """
    spark = docs.sparkSession
    different = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hashed"))
    grams = [written(gram_counts(different.dropDuplicates(["lang", "hashed"]), "text", "lang"), "gram-counts")]
    for order in range(ORDER - 1, 0, -1):  # below the top, an n-gram counts once for each different unit before it
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
        grams.insert(0, written(grams[0].groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts"))
    lower, tables = None, []
    for order, counted in enumerate(grams, 1):
        lower = written(_interpolated(_discounted(counted), lower, order), "gram-weights")
        context = F.shiftrightunsigned("gram", 16)
        tables += [lower.select("lang", F.lit(order - 1).alias("level"), F.col("gram").alias("key"), F.log("p").alias("value")),
                   lower.groupBy("lang", context.alias("key")).agg(F.log(F.first("backoff")).alias("value"))
                   .select("lang", F.lit(ORDER + order - 1).alias("level"), "key", "value")]
    place = ["lang", "level", "key"]
    blocks = written(reduce(DataFrame.union, tables).repartitionByRange(*place).sortWithinPartitions(*place)
                     .mapInPandas(_packed, "lang string, level int, first long, keys binary, values binary"), "gram-blocks")
    models: dict[str | None, LanguageModel] = {}
    sent = [(r["lang"], r["level"], r["first"], spark.sparkContext.broadcast((bytes(r["keys"]), bytes(r["values"]))))
            for r in blocks.toLocalIterator()]
    for name, level, first, block in sorted(sent, key=lambda r: r[2]):
        model = models.setdefault(name, LanguageModel())
        (model.logp + model.backoff)[level].add(first, block)
    return models


def entropies(texts: list[str | None], languages: list[str | None], models: dict) -> list[float | None]:
    """Log-perplexity per UTF-16 unit of each text; all texts of a language are looked up at once."""
    out: list[float | None] = [None] * len(texts)
    by_language: dict[str | None, list[int]] = {}
    for row, (text, language) in enumerate(zip(texts, languages, strict=True)):
        if text and language in models:
            by_language.setdefault(language, []).append(row)
    for language, rows in by_language.items():
        grams = [character_grams(texts[row]) for row in rows]
        different, place = np.unique(np.concatenate(grams), return_inverse=True)
        scores = np.split(models[language].score(different)[place], np.cumsum([len(g) for g in grams])[:-1])
        for row, score in zip(rows, scores, strict=True):
            out[row] = -score.mean()
    return out


def measures(docs: DataFrame, models: dict, text: str = "text", lang: str = "lang") -> Column:
    """Column: a struct of the text statistics and ``entropy``, log-perplexity per UTF-16 unit.

    ``entropy`` is NULL for NULL and empty texts and for a language without a model.
    """
    @F.pandas_udf(f"{STATISTICS}, entropy double")
    def measured(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows, languages, out = texts.tolist(), langs.tolist(), []
        for part in chunks(rows):
            frame = pd.DataFrame(text_statistics(rows[part]))
            frame["entropy"] = entropies(rows[part], languages[part], models)
            out.append(frame.astype({"entropy": "float64"}))
        return pd.concat(out, ignore_index=True)

    return measured(F.col(text), F.col(lang).cast("string"))


def judge(docs: DataFrame, into: str = "quality", text: str = "text", lang: str = "lang",
          keep: list[str] | None = None, width: float = BAND_WIDTH) -> DataFrame:
    """Columns ``keep`` of every document (all by default) and its verdict in struct ``into``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated 3-word
    windows. ``kept``: the base rules hold and log-perplexity lies within the
    language's band, which reaches ``width`` times the distance between the quartiles
    beyond each quartile. Quartiles are taken over the language's different texts that pass
    the base rules, so copies don't narrow the band. NULL and empty texts fail the base rules; texts without a language have
    a band of their own. Repeated rows are judged alike.
    """
    scored = free_name(docs, "measured")
    docs = docs.select(*(keep or docs.columns), measures(docs, fit(docs, text, lang), text, lang).alias(scored),
                       F.col(lang).cast("string").alias(band_of := free_name(docs, "band_of")),
                       F.xxhash64(text).alias(hashed := free_name(docs, "hashed")))
    m = {f: F.col(f"{scored}.{f}") for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "entropy")}
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])
    docs = written(docs, "measured")
    different = docs.where(~failed).groupBy(F.col(band_of).alias("l"), hashed).agg(F.min(m["entropy"]).alias("entropy"))
    quartiles = different.groupBy("l").agg(F.percentile(F.round("entropy", 3), [0.25, 0.75]).alias("q"))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.02)) * width
    bands = quartiles.select("l", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    bands = bands.select("l", F.struct("low", "high").alias(band := free_name(docs, "band")))
    limits = F.col(band)
    kept = F.coalesce(~failed & m["entropy"].between(limits["low"], limits["high"]), F.lit(False))
    return (docs.join(bands.withColumnRenamed("l", key := free_name(docs, "l")), F.col(band_of).eqNullSafe(F.col(key)), "left")
            .select(*(c for c in docs.columns if c not in (scored, band_of, hashed, into)),
                    F.struct(*(m[f].alias(f) for f in m), failed.alias("base_failed"), kept.alias("kept")).alias(into)))
