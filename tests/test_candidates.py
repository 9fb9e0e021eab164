"""Candidate selection and feature assembly on small hand-built tables."""

import datetime as dt

from pricewell import schemas
from pricewell.operators import features as feat
from pricewell.operators import orders as ords
from pricewell.operators import promotions as promos

T = dt.datetime


def orders(spark, rows):
    full = [(o, p, t, 0.5, 4.0, "4.5", left, t or T(2025, 1, 1)) for o, p, t, left in rows]
    return spark.createDataFrame(full, schemas.ORDER_SNAPSHOTS)


def test_latest_keeps_ties_and_never_falls_back(spark):
    df = orders(spark, [
        (1, 10, T(2025, 3, 1), 0.5), (2, 10, T(2025, 3, 1), 0.2),    # tied latest: both kept
        (3, 10, T(2025, 2, 1), 0.9),
        (4, 20, T(2025, 3, 5), -0.1), (5, 20, T(2025, 1, 1), 0.7),   # latest over: no fallback
        (6, 30, T(2025, 3, 2), 0.0),                                 # exactly 0 is kept
        (7, 40, None, 0.5),                                          # no order time
        (1, 10, T(2025, 3, 1), 0.5),                                 # exact repeat
    ])
    latest = ords.latest_order_snapshot(df)
    assert sorted(r["order_id"] for r in latest.collect()) == [1, 2, 6]
    counts = {r["product_id"]: r["order_count"] for r in ords.order_counts(df).collect()}
    assert counts == {10: 3, 20: 2, 30: 1, 40: 0}
    top = {r["product_id"]: r["slots"] for r in ords.top_recent_products(latest, 2).collect()}
    assert top == {30: 1, 10: 1}
    assert {r["product_id"]: r["slots"] for r in ords.top_recent_products(latest, 3).collect()} \
        == {30: 1, 10: 2}


def test_features_latest_rows(spark):
    products = spark.createDataFrame([(10, 1, 20.0, 16.0, 21.0), (30, 1, 9.0, None, 9.5)],
                                     schemas.PRODUCTS)
    df = orders(spark, [(1, 10, T(2025, 3, 1), 0.5), (2, 10, T(2025, 3, 1), 0.2),
                        (6, 30, T(2025, 3, 2), 0.0), (8, 99, T(2025, 3, 3), 0.4)])
    promo = spark.createDataFrame(
        [(100, 10, 25.0, 15.0, T(2025, 1, 1), T(2025, 2, 1)),
         (101, 10, 24.0, None, T(2025, 7, 1), T(2025, 9, 1))], schemas.PROMOTIONS)
    latest = ords.latest_order_snapshot(df)
    ids = feat.candidate_ids(ords.top_recent_products(latest, 10), 10)
    rows = feat.features_latest(products, latest, promo, ids).collect()
    # product 10: 2 latest orders x 2 promotions; product 30: 1 order x no promotion;
    # product 99 is missing from the catalogue and gives no row.
    assert len(rows) == 5
    assert {r["product_id"] for r in rows} == {10, 30}
    only = [r for r in rows if r["product_id"] == 30][0]
    assert only["promotion_id"] is None and only["product_cost"] is None
    assert only["shop_score"] == 0.9 and only["product_score"] == 0.8
    active = feat.features_latest_active_bands(products, latest, promo, ids, T(2025, 8, 1)).collect()
    assert len(active) == 3


def test_empty_candidates_give_empty_result_with_columns(spark):
    products = spark.createDataFrame([], schemas.PRODUCTS)
    latest = ords.latest_order_snapshot(orders(spark, [(1, 10, T(2025, 3, 1), 0.5)]))
    ids = spark.createDataFrame([], "product_id bigint")
    out = feat.features_latest(products, latest, spark.createDataFrame([], schemas.PROMOTIONS), ids)
    assert out.count() == 0
    assert out.columns == feat.FEATURE_ROW_COLUMNS


def test_promotion_filters_and_overlaps(spark):
    rows = [(1, 10, 5.0, 1.0, T(2025, 8, 1), T(2025, 8, 1)),          # zero length at as_of: active
            (2, 10, 5.0, 1.0, T(2025, 7, 1), T(2025, 8, 10)),
            (3, 10, None, 1.0, T(2025, 8, 5), T(2025, 8, 20)),         # future: unexpired, not active
            (4, 10, 5.0, 1.0, T(2025, 9, 1), T(2025, 8, 1)),           # ends before it starts
            (5, 20, 5.0, 1.0, None, T(2025, 12, 1)),
            (6, 10, 5.0, 1.0, T(2024, 1, 1), T(2026, 1, 1))]           # long: overlaps 1, 2, 3
    p = spark.createDataFrame(rows, schemas.PROMOTIONS)
    as_of = T(2025, 8, 1)
    assert sorted(r[0] for r in promos.active_promotions(p, as_of).collect()) == [1, 2, 6]
    assert sorted(r[0] for r in promos.unexpired_promotions(p, as_of).collect()) == [1, 2, 3, 4, 5, 6]
    pairs = sorted((r["promotion_id_a"], r["promotion_id_b"])
                   for r in promos.overlapping_promotions(p, bucket_days=3).collect())
    assert pairs == [(1, 2), (1, 6), (2, 3), (2, 6), (3, 6)]
