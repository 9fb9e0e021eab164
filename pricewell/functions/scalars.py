"""Scalar rules of the repricing engine as native Spark expressions.

Every function maps Columns to a Column, so the rules stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. No exponent, no thousands separator, no decimal comma.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Text layout of legacy promotion times, e.g. 05Jul2025:18:03:00.123456.
LEGACY_TIME_FORMAT = "ddMMMyyyy:HH:mm:ss.SSSSSS"

# Fixed origin for converting timestamps without time zone to microseconds.
EPOCH = dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so averages, bounds and comparisons treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def plain_decimal(text: Column | str) -> Column:
    """Text trimmed of spaces read as a double when it is a plain decimal, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def scale_rating(c: Column | str, max_score: float = 5.0) -> Column:
    """A rating out of ``max_score`` as a share of it. No clipping."""
    return _col(c) / F.lit(float(max_score))


def clip_unit(c: Column | str) -> Column:
    """Clip to [0, 1]; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def cost_from_margin(price: Column | str, gross_margin: float = 0.2) -> Column:
    """Unit cost implied by a list price and a gross margin."""
    return _col(price) * F.lit(1.0 - gross_margin)


def clamp(p: Column | str, min_price: float, max_price: float) -> Column:
    """Clamp to [min_price, max_price], upper bound tested first; NULL stays NULL."""
    p = nan_to_null(p)
    return (F.when(p > F.lit(float(max_price)), F.lit(float(max_price)))
            .when(p < F.lit(float(min_price)), F.lit(float(min_price)))
            .otherwise(p))


def bound_to_band(p: Column | str, highest: Column | str, lowest: Column | str) -> Column:
    """Bound a price by a promotion band.

    Above the highest price gives the highest price; otherwise below the lowest gives
    the lowest; only otherwise is the price rounded, half to even, to a whole number.
    A missing bound is ignored and a NULL price stays NULL.
    """
    p, h, lo = nan_to_null(p), _col(highest), _col(lowest)
    return (F.when(h.isNotNull() & (p > h), h)
            .when(lo.isNotNull() & (p < lo), lo)
            .otherwise(F.bround(p, 0)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 for a timestamp without time zone."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_micros(micros: Column | str) -> Column:
    """The timestamp without time zone that many microseconds after 1970-01-01."""
    day, m = F.lit(86_400_000_000), _col(micros)
    seconds = (F.pmod(m, day).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.floor(m / day).cast("int"), F.lit(0), F.lit(0), seconds)


def elapsed_fraction(as_of: dt.datetime, start: Column | str, end: Column | str) -> Column:
    """Share of a period elapsed at ``as_of``; NULL for a zero-length period."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return F.try_divide(micros_between(start, moment).cast("double"),
                        micros_between(start, end).cast("double"))


def parse_legacy_time(text: Column | str) -> Column:
    """Parse legacy promotion-time text; malformed text raises an error."""
    return F.to_timestamp_ntz(_col(text), F.lit(LEGACY_TIME_FORMAT))


def format_legacy_time(ts: Column | str) -> Column:
    """Render a timestamp in the legacy promotion-time layout."""
    return F.date_format(_col(ts), LEGACY_TIME_FORMAT)
