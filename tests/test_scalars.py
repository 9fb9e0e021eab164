import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewell.functions import scalars as S


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


BAND_CASES = [
    (25.0, 10.0, 19.8, 19.8),     # clamped to the top, not rounded
    (5.0, 10.4, 20.0, 10.4),      # clamped to the bottom, not rounded
    (19.6, 10.0, 19.8, 20.0),     # rounding may leave the band
    (12.5, 10.0, 20.0, 12.0),     # halves to even
    (13.5, 10.0, 20.0, 14.0),
    (15.4, None, None, 15.0),     # no promotion
    (15.0, 20.0, 10.0, 10.0),     # inverted band: the upper bound is tested first
    (float("nan"), 10.0, 20.0, None),
    (None, 10.0, 20.0, None),
    (25.0, None, 19.8, 19.8),     # a missing bound is ignored
    (5.0, 10.0, None, 10.0),
]


@pytest.mark.parametrize("p,lo,hi,expected", BAND_CASES)
def test_bound_to_band(spark, p, lo, hi, expected):
    got = one(spark, S.bound_to_band("p", "h", "l"), "p double, l double, h double", [(p, lo, hi)])[0]
    assert got == expected


def test_clamp(spark):
    got = one(spark, S.clamp("p", 0, 1000), "p double",
              [(-5.0,), (1500.0,), (12.345,), (None,), (float("nan"),)])
    assert got == [0.0, 1000.0, 12.345, None, None]


@pytest.mark.parametrize("text,expected", [
    ("4", 4.0), ("4.2", 4.2), ("4.20", 4.2), (" 4.2 ", 4.2), ("", None), ("N/A", None),
    ("-", None), ("null", None), ("4,5", None), (None, None), ("1e3", None)])
def test_plain_decimal(spark, text, expected):
    assert one(spark, S.plain_decimal("t"), "t string", [(text,)])[0] == expected


def test_elapsed_fraction(spark):
    t = dt.datetime
    rows = [(t(2025, 7, 1), t(2025, 8, 31)), (t(2025, 8, 1), t(2025, 8, 1)), (None, t(2025, 9, 1)),
            (t(2025, 9, 1), t(2025, 8, 1))]
    got = one(spark, S.elapsed_fraction(t(2025, 8, 1), "a", "b"), "a timestamp_ntz, b timestamp_ntz", rows)
    assert math.isclose(got[0], 31 / 61)
    assert got[1] is None and got[2] is None
    assert got[3] == 1.0  # ends before it starts: the ratio's sign (-31 / -31)


def test_legacy_time_round_trip_and_error(spark):
    ts = dt.datetime(2025, 7, 5, 18, 3, 0, 123456)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    text = df.select(S.format_legacy_time("t").alias("s"))
    assert text.first()["s"] == "05Jul2025:18:03:00.123456"
    assert text.select(S.parse_legacy_time("s")).first()[0] == ts
    bad = spark.createDataFrame([("2025-07-05 18:03:00",)], "s string")
    with pytest.raises(Exception):
        bad.select(S.parse_legacy_time("s")).collect()


def test_clip_and_margin(spark):
    got = one(spark, S.clip_unit("x"), "x double", [(-0.1,), (0.0,), (0.5,), (1.2,), (None,)])
    assert got == [0.0, 0.0, 0.5, 1.0, None]
    assert one(spark, S.cost_from_margin("p", 0.2), "p double", [(10.0,), (None,)]) == [8.0, None]
    assert one(spark, S.scale_rating(F.col("x")), "x double", [(4.5,)]) == [0.9]


def _python_bound(p, lo, hi):
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return None
    if hi is not None and p > hi:
        return hi
    if lo is not None and p < lo:
        return lo
    return float(round(p))  # Python rounds halves to even, as the rule asks


def test_bound_to_band_matches_a_plain_statement_of_the_rule(spark):
    import random

    rng = random.Random(7)

    def value():
        r = rng.random()
        if r < 0.1:
            return None
        if r < 0.15:
            return float("nan")
        if r < 0.3:
            return float(rng.randint(0, 40)) + 0.5  # exact halves
        return round(rng.uniform(-5, 45), 2)

    rows = []
    for _ in range(2000):
        lo, hi = value(), value()
        lo = None if lo is not None and math.isnan(lo) else lo
        hi = None if hi is not None and math.isnan(hi) else hi
        rows.append((value(), lo, hi))
    got = one(spark, S.bound_to_band("p", "h", "l"), "p double, l double, h double", rows)
    for (p, lo, hi), g in zip(rows, got):
        assert g == _python_bound(p, lo, hi), (p, lo, hi, g)
