"""Jobs return the rows their expected SQL states, on the small tables and the odd ones.

The odd tables carry NULLs, NaN, repeated rows and repeated keys.
"""

import pytest

from pricewell.plans import audit, expected_sql as R, history, outlook, reprice, selection, train
from pricewell.streaming import jobs as streams
from tests.helpers import duckdb_rows, same_rows, spark_rows, tables_dir

CASES = {
    "last_order_time": (selection.last_order_time, R.LAST_ORDER_TIME),
    "latest_order_snapshot": (selection.latest_order_snapshot, R.LATEST_ORDER_SNAPSHOT),
    "top_recent_products": (selection.top_recent_products, R.TOP_RECENT_PRODUCTS),
    "order_counts": (selection.order_counts, R.ORDER_COUNTS),
    "top_ordered_products": (selection.top_ordered_products, R.TOP_ORDERED_PRODUCTS),
    "active_promotions": (selection.active_promotions, R.ACTIVE_PROMOTIONS),
    "vendor_promoted_products": (selection.vendor_promoted_products, R.VENDOR_PROMOTED_PRODUCTS),
    "promotion_progress": (selection.promotion_progress, R.PROMOTION_PROGRESS),
    "overlapping_promotions": (selection.overlapping_promotions, R.OVERLAPPING_PROMOTIONS),
    "promotion_order_uplift": (selection.promotion_order_uplift, R.PROMOTION_ORDER_UPLIFT),
    "effective_price_bands": (selection.effective_price_bands, R.EFFECTIVE_PRICE_BANDS),
    "order_price_bands": (selection.order_price_bands, R.ORDER_PRICE_BANDS),
    "reprice_price_history": (history.reprice_price_history, R.REPRICE_PRICE_HISTORY),
    "price_schedule": (outlook.price_schedule, R.PRICE_SCHEDULE),
    "features_latest": (selection.features_latest, R.FEATURES_LATEST),
    "features_averaged": (selection.features_averaged, R.FEATURES_AVERAGED),
    "score_prices": (reprice.score_prices, R.SCORE_PRICES),
    "bound_price": (reprice.bound_price, R.BOUND_PRICE),
    "reprice_recent_products": (reprice.reprice_recent_products, R.REPRICE_RECENT_PRODUCTS),
    "reprice_within_markdown_budget": (reprice.reprice_within_markdown_budget, R.REPRICE_WITHIN_MARKDOWN_BUDGET),
    "reprice_keyed_models": (reprice.reprice_keyed_models, R.REPRICE_KEYED_MODELS),
    "keyed_model_coverage": (reprice.keyed_model_coverage, R.KEYED_MODEL_COVERAGE),
    "reprice_legacy_averaged": (reprice.reprice_legacy_averaged, R.REPRICE_LEGACY_AVERAGED),
    "reprice_point_in_time": (reprice.reprice_point_in_time, R.REPRICE_POINT_IN_TIME),
    "write_price_updates": (reprice.write_price_updates, R.WRITE_PRICE_UPDATES),
    "below_cost_prices": (reprice.below_cost_prices, R.BELOW_COST_PRICES),
    "orphan_orders": (audit.orphan_orders, R.ORPHAN_ORDERS),
    "non_candidate_products": (audit.non_candidate_products, R.NON_CANDIDATE_PRODUCTS),
    "feature_null_audit": (audit.feature_null_audit, R.FEATURE_NULL_AUDIT),
    "validate_order_snapshots": (audit.validate_order_snapshots, R.VALIDATE_ORDER_SNAPSHOTS),
    "daily_pay_counts_from_orders": (audit.daily_pay_counts_from_orders, R.DAILY_PAY_COUNTS_FROM_ORDERS),
    "parse_csv_with_defaults": (train.parse_csv_with_defaults, R.PARSE_CSV_WITH_DEFAULTS),
    "ingest_training_files": (train.ingest_training_files, R.INGEST_TRAINING_FILES),
    "standardize_training": (train.standardize_training, R.STANDARDIZE_TRAINING),
    "ordered_batches": (train.ordered_batches, R.ORDERED_BATCHES),
    "evaluate_keyed_models": (train.evaluate_keyed_models, R.EVALUATE_KEYED_MODELS),
    "stream_reprice_new_orders": (streams.stream_reprice_new_orders, R.STREAM_REPRICE_NEW_ORDERS),
    "stream_idle_product_alerts": (streams.stream_idle_product_alerts, R.STREAM_IDLE_PRODUCT_ALERTS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables_dir(folder)
    cols, expected = duckdb_rows(sql, d)
    got = job(spark, d)
    assert sorted(got.columns) == sorted(cols)
    ok, why = same_rows(spark_rows(got, cols), expected)
    assert ok, why


def test_approximate_aggregates_stay_within_bounds(spark):
    d = tables_dir("odd")
    _, exact = duckdb_rows("""SELECT CAST(order_time AS DATE), count(DISTINCT product_id)
                              FROM order_snapshots WHERE order_time IS NOT NULL GROUP BY 1""", d)
    exact = dict(exact)
    for r in audit.approx_distinct_products_per_day(spark, d).collect():
        assert abs(r["products"] - exact[r["order_date"]]) <= 0.05 * exact[r["order_date"]]
    _, prices = duckdb_rows("""SELECT user_id, list(current_price ORDER BY current_price) FROM products
                               WHERE user_id IS NOT NULL AND current_price IS NOT NULL GROUP BY 1""", d)
    prices = dict(prices)
    for r in audit.approx_price_quantiles(spark, d).collect():
        ordered = prices[r["user_id"]]
        n = len(ordered)
        assert r["n"] == n
        for q, value in [(0.5, r["p50"]), (0.9, r["p90"])]:
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)
