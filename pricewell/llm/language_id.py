"""Language identification: first the family, then the language within it.

Texts are described by the frequencies of their 1 to 3 letter sequences. Linear support
vector machines first tell language families apart; within a family, one machine for
each pair of languages votes, so closely related languages are separated on what
distinguishes just them.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import chunks, written

FEATURES = 4096
SAMPLE_TEXTS = 3000
UNKNOWN = "und"

#: Language families by the ISO 639-1 codes of their members.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}


@cache
def _letters() -> np.ndarray:
    """Which UTF-16 units are letters; halves of surrogate pairs count as such."""
    return np.array([0xD800 <= c < 0xE000 or chr(c).isalpha() for c in range(1 << 16)])


def letter_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: root relative frequencies of hashed letter sequences, and whether it has letters.

    Anything but letters counts as one space between words.
    """
    out = np.zeros((len(texts), FEATURES), np.float32)
    has = np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        units = np.frombuffer(f" {text or ''} ".lower().encode("utf-16-le"), np.uint16)
        letter = _letters()[units]
        has[row] = any(map(str.isalpha, text or ""))
        if not has[row]:
            continue
        units = np.where(letter, units, 32).astype(np.uint32)[letter | np.append(True, letter[:-1])]
        codes, count = units, np.zeros(FEATURES)
        for n in (1, 2, 3):
            if n > 1:
                codes = codes[:-1] * np.uint32(0x01000193) ^ units[n - 1:]
            slot = (codes * np.uint32(0x9E3779B1)) >> np.uint32(20)
            count += np.bincount(slot, minlength=FEATURES) / max(1, len(slot))
        out[row] = np.sqrt(count / 3)
    return out, has


def separating_plane(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 20) -> np.ndarray:
    """Weights, then bias, of a linear support vector machine with squared hinge loss.

    Solved by dual coordinate descent: each step sets one text's multiplier to its best.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0)
    slack = 1 / (2 * cost)
    size = (x * x).sum(axis=1) + slack
    weights, multiplier = np.zeros(x.shape[1]), np.zeros(len(x))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            gradient = sign[i] * (weights @ x[i]) - 1 + slack * multiplier[i]
            moved = max(0.0, multiplier[i] - gradient / size[i]) - multiplier[i]
            if moved:
                multiplier[i] += moved
                weights += moved * sign[i] * x[i]
    return weights


class PairwiseMachines:
    """One linear machine for each pair of labels; the label with most votes wins."""

    def __init__(self, x: np.ndarray, taught: np.ndarray):
        self.labels = sorted(set(taught))
        self.pairs = list(combinations(self.labels, 2))
        planes = [separating_plane(x[both], taught[both] == a) for a, b in self.pairs
                  for both in [np.isin(taught, [a, b])]]
        self.planes = np.array(planes).T.reshape(FEATURES + 1, len(self.pairs))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the position of the winning label, and its mean confidence over its pairs."""
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        sure = 1 / (1 + np.exp(-(x @ self.planes[:-1] + self.planes[-1])))
        votes, total = np.zeros((len(x), len(self.labels))), np.zeros((len(x), len(self.labels)))
        for k, (a, b) in enumerate(self.pairs):
            for label, p in ((self.labels.index(a), sure[:, k]), (self.labels.index(b), 1 - sure[:, k])):
                votes[:, label] += p > 0.5
                total[:, label] += p
        best = np.argmax(votes + total / (1 + len(self.labels)), axis=1)
        return best, total[np.arange(len(x)), best] / (len(self.labels) - 1)


class LanguageIdentifier:
    """Machines between families, and between the languages of each."""

    def __init__(self, families: PairwiseMachines | None, languages: dict[str, PairwiseMachines]):
        self.families, self.languages = families, languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and a score from 0 to 1; ``und`` and 0 without letters."""
        x, known = letter_features(texts)
        out, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.languages:
            return out.tolist(), score
        family, sure = self.families.predict(x)
        for k, name in enumerate(self.families.labels):
            rows = np.flatnonzero(known & (family == k))
            if len(rows):
                language, within = self.languages[name].predict(x[rows])
                out[rows] = np.array(self.languages[name].labels, object)[language]
                score[rows] = sure[rows] * within
        return out.tolist(), score


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", families: dict[str, list[str]] = FAMILIES,
        sample: int = SAMPLE_TEXTS) -> LanguageIdentifier:
    """Learn to tell the languages of ``docs`` apart from about ``sample`` texts.

    Every language gets the same part of the sample, drawn by the hash of its texts;
    repeats of a text count once. NULL languages and texts, and texts without letters,
    teach nothing. A language outside ``families`` is a family of its own. Without any
    labelled text, every prediction is ``und``.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # of distinct texts: many copies of one must not thin out the others
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return LanguageIdentifier(None, {})
    share = F.create_map(*(F.lit(v) for name, n in sizes.items() for v in (name, sample / len(sizes) / max(n, 1))))[F.col("lang")]
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53) < share

    @F.pandas_udf("binary")
    def features(batch: pd.Series) -> pd.Series:
        x, known = letter_features(batch.tolist())
        return pd.Series([row.tobytes() if k else None for row, k in zip(x, known, strict=True)], dtype=object)

    rows = labelled.where(drawn).distinct().select("lang", features("text").alias("x")).toPandas().dropna()
    rows = rows.sort_values(["lang", "x"])
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), FEATURES)
    langs = rows["lang"].to_numpy(object)
    family = np.array([next((f for f, members in families.items() if name in members), name) for name in langs], object)
    return LanguageIdentifier(PairwiseMachines(x, family),
                              {f: PairwiseMachines(x[family == f], langs[family == f]) for f in set(family)})


def identify(spark: SparkSession, model: LanguageIdentifier, text: str | Column) -> Column:
    """Column: a struct of ``lang`` and ``score`` for each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identified(batch: pd.Series) -> pd.DataFrame:
        texts, langs, scores = batch.tolist(), [], [np.empty(0)]
        for part in chunks(texts):
            found, score = shared.value.predict(texts[part])
            langs += found
            scores.append(score)
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": np.concatenate(scores)})

    return identified(text)
