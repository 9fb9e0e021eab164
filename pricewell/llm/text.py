"""Words, word hashes and column helpers shared by the text operators.

Texts are handled as UTF-8 bytes: every byte of a character outside ASCII is 0x80 or
above, so ASCII rules (lower-casing A-Z, splitting on ASCII separators) apply to bytes
exactly as they would to characters, at C speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricewell.session import shared_dir
from pricewell.sources.snapshots import materialize

CHUNK_CHARS = 2_000_000
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _word_byte(b: int) -> int:
    if 0x41 <= b <= 0x5A:
        return b + 32
    return b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20


_WORD_BYTES = bytes(_word_byte(b) for b in range(256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and any character beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode().split()


def chunks(texts: list, size: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of rows with at most ``size`` characters together; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and total + length > size:
            yield slice(start, i)
            start, total = i, 0
        total += length
    if len(texts) > start:
        yield slice(start, len(texts))


def powers(count: int) -> np.ndarray:
    """The first powers of an odd 64-bit number, from 1 on."""
    out = np.full(count, _BASE)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, computed over one joined buffer."""
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)[:len(data)]
    values = np.where(data == 32, 0, data.astype(np.uint64) + np.uint64(1))
    values *= powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _BASE
    return h ^ (h >> np.uint64(32))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by the position of the first."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k:k + count]
    return mixed(out)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a table in the cluster's shared folder."""
    return materialize(df, work_path(df.sparkSession, name))


def work_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/pricewell/work/{name}"
