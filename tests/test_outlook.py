import datetime as dt
import itertools
import math
import random

import numpy as np

from pricewell.operators import bands
from pricewell.operators import explain
from pricewell.operators import model as mdl
from pricewell.plans import outlook
from pricewell.schemas import FEATURES, ORDER_SNAPSHOTS
from pricewell.streaming import jobs
from tests.helpers import tables_dir

NOON = dt.datetime(2025, 8, 1, 12)
TICK = dt.timedelta(microseconds=1)


def test_contributions_are_the_mean_change_over_all_orders_of_the_inputs(spark):
    draw = random.Random(4)
    layers = [([[draw.gauss(0, 1) for _ in range(b)] for _ in range(a)], [draw.gauss(0, 1) for _ in range(b)])
              for a, b in ((6, 10), (10, 10), (10, 1))]
    model = mdl.PriceModel("0000", 1, [1.0] * 6, [2.0, 0.5, 0.0, 1.0, 3.0, 1.0], 50.0, 20.0, layers)
    rows = [[draw.gauss(1, 2) for _ in FEATURES] for _ in range(5)]

    def price(values):
        h = np.array([(v - 1.0) / s if s else 0.0 for v, s in zip(values, model.feature_std)])
        for depth, (w, b) in enumerate(layers):
            h = h @ np.array(w) + b
            h = np.maximum(h, 0) if depth < 2 else h
        return h[0] * 20.0 + 50.0

    found = spark.createDataFrame(rows, FEATURES).coalesce(1).select(explain.input_contributions(model).alias("e")).select("e.*").collect()
    orders = list(itertools.permutations(range(6)))
    for row, values in zip(found, rows):
        expected = [0.0] * 6
        for order in orders:
            now = [1.0] * 6
            for i in order:
                before, now[i] = price(now), values[i]
                expected[i] += (price(now) - before) / len(orders)
        assert np.allclose(row[1:7], expected) and row[3] == 0
        assert math.isclose(row.base_price, price([1.0] * 6)) and math.isclose(row.prediction, price(values))


def test_explained_prices_add_up_to_the_predictions(spark):
    folder = tables_dir("odd")
    found = outlook.explain_prices(spark, folder).collect()
    assert found and len({r.base_price for r in found}) == 1
    assert all(math.isclose(sum(r[2:9]), r.prediction, abs_tol=1e-6) for r in found)


def test_schedule_changes_only_when_the_price_does(spark):
    def at(hours):
        return NOON + dt.timedelta(hours=hours)

    promotions = [(1, at(-5), at(2), 40.0), (1, at(2) + TICK, at(3), 40.0), (1, at(900), at(2000), 30.0), (2, at(-9), at(-1), 1.0),
                  (2, at(5), at(6), 99.0), (3, at(-9), at(0), 7.0)]
    banded = spark.createDataFrame([(*p, None) for p in promotions], "product_id long, valid_from timestamp_ntz, "
                                   "valid_to timestamp_ntz, highest_price double, lowest_price double")
    prices = spark.createDataFrame([(1, 50.5), (2, 60.0), (3, 8.0)], "product_id long, unbounded double")
    found = bands.steady_prices(bands.price_moments(prices, banded, NOON), cell_days=1).collect()
    assert sorted(map(tuple, found)) == [
        (1, NOON, at(3), 40.0), (1, at(3) + TICK, at(900) - TICK, 50.0), (1, at(900), at(2000), 30.0), (1, at(2000) + TICK, None, 50.0),
        (2, NOON, None, 60.0), (3, NOON, NOON, 7.0), (3, NOON + TICK, None, 8.0)]


def test_idle_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    draw = random.Random(8)
    day = dt.timedelta(days=1)
    rows = []
    for order in range(120):
        placed = dt.datetime(2025, 1, 1) + draw.randrange(200) * day
        arrived = placed + draw.choice([0, 0, 0, 1, 5, 30, 31, 45]) * day
        rows.append((order, draw.randrange(6), None if order % 20 == 0 else placed, 0.5, 4.0, "4", 0.5, arrived))
    rows = sorted(rows + rows[:10], key=lambda r: r[-1])
    last = rows[-1][-1]
    rows.append((900, 9, last - 30 * day, 0.5, 4.0, "4", 0.5, last))  # due at the last moment
    expected = set()
    for _, product, placed, *_, arrived in rows:
        due = placed and placed + 30 * day
        if due and due <= last and placed == max((r[2] for r in rows if r[1] == product and r[2] and r[-1] <= due), default=None):
            expected.add((product, placed, due))
    landing = str(tmp_path / "landing")

    def alerts(out, step):
        found = jobs.stream_idle_product_alerts(spark, landing, source_dir=landing, out_root=str(tmp_path / out), file_glob=None,
                                                max_files_per_trigger=step, compact_every=3).collect()
        assert len(found) == len(set(found))
        return set(map(tuple, found))

    for start in range(0, len(rows), 30):
        spark.createDataFrame(rows[start:start + 30], ORDER_SNAPSHOTS).coalesce(1).write.mode("append").parquet(landing)
        if start in (0, 60):
            alerts("stopped", 1)
    assert alerts("stopped", 1) == alerts("at-once", None) == expected
