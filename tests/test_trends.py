import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import duckdb
from pyspark.sql import functions as F

from pricewell.operators import trends
from pricewell.operators.pricing import within_markdown_budget
from pricewell.plans import audit
from pricewell.sources.snapshots import committed_versions
from tests.helpers import tables_dir

DAY = dt.date(2025, 3, 1)


def cheapest_cuts(counts):
    """The periods of a short series, by trying all ways to cut it in exact arithmetic."""
    n = len(counts)
    steps = [Fraction(b - a) ** 2 for a, b in itertools.pairwise(counts)]
    penalty = Fraction(math.log(n)) * sum(steps) / len(steps) if steps else 0
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [counts[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            cost = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) + penalty for p in parts)
            ways.append((cost, len(parts), cuts))
    least = min(ways)[0]
    return min(w[1:] for w in ways if w[0] <= least * (1 + Fraction(1, 10**9)))[1]


def test_sales_shifts_equal_an_exhaustive_search(spark):
    draw = random.Random(2)
    series = [[5] * 6, [1, 1, 9, 9], [0, 0, 50, 50, 0, 0], [7], [3, 8], [1, 2, 1, 2, 1, 2, 1, 2]]
    series += [[draw.choice([0, 1, 30]) + draw.randrange(4) for _ in range(draw.randrange(2, 10))] for _ in range(30)]
    rows = [(v, DAY + dt.timedelta(days=2 * i), n) for v, counts in enumerate(series) for i, n in enumerate(counts)]
    daily = spark.createDataFrame(rows + rows[:9], "user_id long, trade_date date, pay_count long")
    found = {}
    for r in trends.sales_shifts(daily).orderBy("user_id", "first_date").collect():
        found.setdefault(r.user_id, []).append(r)
    for vendor, counts in enumerate(series):
        edges = [0, *cheapest_cuts(counts), len(counts)]
        assert [r.days for r in found[vendor]] == [b - a for a, b in itertools.pairwise(edges)]
        assert [(r.first_date - DAY).days // 2 for r in found[vendor]] == edges[:-1]
        assert all(math.isclose(r.mean_count, sum(counts[a:b]) / (b - a)) for r, a, b in zip(found[vendor], edges, edges[1:]))


def test_trailing_products_are_within_5_percent_and_later_arrivals_only_add_rows(spark, tmp_path):
    folder, cut = tables_dir("sf0.01"), dt.datetime(2025, 5, 1)
    orders = spark.read.parquet(f"{folder}/order_snapshots.parquet")
    source, store = str(tmp_path / "tables"), str(tmp_path / "store")
    orders.where(F.col("ingested_at") <= F.lit(cut)).write.parquet(f"{source}/order_snapshots.parquet")
    audit.trailing_active_products(spark, source, out_root=store).collect()
    first = committed_versions(spark, store)
    found = dict(tuple(r) for r in audit.trailing_active_products(spark, folder, out_root=store).collect())
    assert committed_versions(spark, store)[:len(first)] == first
    exact = dict(duckdb.sql(f"""
        WITH sold AS (SELECT DISTINCT product_id, order_time::DATE AS d FROM '{folder}/order_snapshots.parquet' WHERE order_time IS NOT NULL),
        ends AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS e FROM sold)
        SELECT e, count(DISTINCT product_id) FROM ends JOIN sold ON d BETWEEN e - 27 AND e GROUP BY e""").fetchall())
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_markdowns_are_cut_to_the_budget_and_only_the_deepest(spark):
    rows = [(1, 1, 100.0, 50.0), (2, 1, 100.0, 90.0), (3, 1, 100.0, 120.0), (4, 2, 10.0, 9.0), (5, None, 10.0, 1.0),
            (6, 1, None, 5.0), (7, 1, 0.0, 5.0), (8, 1, float("nan"), 5.0), (9, 3, 10.0, 0.0), (10, 3, 30.0, 0.0)]
    prices = spark.createDataFrame(rows, "product_id long, user_id long, old_price double, new_price double")
    found = {r.product_id: (r.new_price, r.markdown_limit) for r in within_markdown_budget(prices, 0.15).collect()}
    # vendor 1 may give 45: 10 for product 2, 35 for product 1
    expected = {1: (65.0, 0.35), 2: (90.0, 0.35), 3: (120.0, 0.35), 4: (9.0, None), 5: (1.0, None), 6: (5.0, None),
                7: (5.0, None), 8: (5.0, None), 9: (8.5, 0.15), 10: (25.5, 0.15)}
    assert found.keys() == expected.keys()
    for product, (price, limit) in expected.items():
        assert math.isclose(found[product][0], price) and (found[product][1] is None) == (limit is None)
        assert limit is None or math.isclose(found[product][1], limit)
