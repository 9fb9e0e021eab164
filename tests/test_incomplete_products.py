import math
import random

import pytest
from pyspark.sql import functions as F

from pricewell.operators.neighbours import nearest_points
from pricewell.plans import outlook
from pricewell.schemas import FEATURES
from pricewell.sources.snapshots import read_snapshot
from tests.helpers import tables_dir


def test_nearest_points_equal_comparing_all_pairs(spark, tmp_path):
    draw = random.Random(5)

    def place(group):  # group 1 has few different values, group 2 is one line
        return (draw.randrange(4) / 2, draw.randrange(3) * 1.0) if group == 1 else (draw.gauss(0, 1), 0.0 if group == 2 else draw.gauss(0, 9))

    points = [(n, g, *place(g)) for n, g in enumerate(draw.choices([0, 1, 2], k=3000))]
    queries = [(g, *place(g)) for g in draw.choices([0, 1, 2, 3], k=400)] + [(0, 1e6, -1e6)] * 3
    found = nearest_points(spark.createDataFrame(queries, "group int, x double, y double"),
                           spark.createDataFrame(points, "point_id long, group int, x double, y double"), ["x", "y"], str(tmp_path)).collect()
    assert len(found) == len({q for q in queries if q[0] != 3})
    for r in found:
        gaps = {p[0]: (p[2] - r.x) ** 2 + (p[3] - r.y) ** 2 for p in points if p[1] == r.group}
        assert math.isclose(gaps[r.point_id], min(gaps.values())) and math.isclose(r.gap, gaps[r.point_id])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incomplete_products_borrow_from_the_most_similar_order(spark, tmp_path, folder):
    folder, out = tables_dir(folder), str(tmp_path)
    found = outlook.reprice_incomplete_products(spark, folder, out_root=out).collect()
    rows = spark.read.parquet(*[str(p) for p in (tmp_path / "work" / "inputs").iterdir()]).collect()
    deviations = spark.read.parquet(f"{folder}/models.parquet").where("model_key = '0000'").orderBy(F.desc("version")).first().feature_std
    complete = [r for r in rows if all(r[c] is not None for c in FEATURES)]
    served = {r.product_id for r in complete}
    gaps = {r.order_id: r for r in rows if r.product_id not in served}
    assert gaps and {r.order_id for r in found} == gaps.keys() and len(found) == len(gaps)
    for r in found:
        own = [(c, d) for c, d in zip(FEATURES, deviations) if d and gaps[r.order_id][c] is not None]
        far = {donor.order_id: math.sqrt(sum(((gaps[r.order_id][c] - donor[c]) / d) ** 2 for c, d in own)) for donor in complete}
        assert math.isclose(r.distance, far[r.donor_order_id], abs_tol=1e-9) and r.distance <= min(far.values()) + 1e-9
    lowest = {}
    for r in found:
        lowest[r.product_id] = min(r.new_price, lowest.get(r.product_id, math.inf))
    stored = {r.product_id: r.current_price for r in read_snapshot(spark, f"{out}/products").collect()}
    assert len(stored) == spark.read.parquet(f"{folder}/products.parquet").count()
    assert all(stored[p] == price for p, price in lowest.items())
