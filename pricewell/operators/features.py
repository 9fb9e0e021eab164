"""Assembling the model inputs of candidate products.

Candidates arrive as a one-column DataFrame of product ids. When the caller knows
the set is bounded (the top-n selectors), it is broadcast, so the large order and
promotion tables are filtered at their scans' side of a broadcast hash join and
never shuffled. Unbounded candidate sets go through ordinary shuffle joins, which
adaptive execution may still turn into broadcasts at runtime.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.scalars import elapsed_fraction, nan_to_null, plain_decimal, scale_rating
from pricewell.operators.orders import order_counts, orders_with_products, top_ordered_products
from pricewell.operators.promotions import active_promotions, unexpired_promotions
from pricewell.schemas import FEATURES

# Largest candidate set that is broadcast to every task (ids only, 8 bytes each).
BROADCAST_CANDIDATES_MAX = 2_000_000

FEATURE_ROW_COLUMNS = ["product_id", "order_id", "promotion_id", *FEATURES,
                       "highest_price", "lowest_price", "target_price"]


def candidate_ids(candidates: DataFrame, bounded_by: int | None = None) -> DataFrame:
    """Distinct candidate ids, broadcast when their count is bounded and small."""
    ids = candidates.select("product_id").distinct()
    if bounded_by is not None and bounded_by <= BROADCAST_CANDIDATES_MAX:
        return F.broadcast(ids)
    return ids


def price_bands_for_ids(promotions: DataFrame, ids: DataFrame) -> DataFrame:
    """Every promotion band of the candidates, whatever its times."""
    return (promotions.join(ids, "product_id", "left_semi")
            .select("promotion_id", "product_id", "highest_price", "lowest_price"))


def candidate_product_prices(products: DataFrame, ids: DataFrame) -> DataFrame:
    """List price and cost of the candidates present in the catalogue."""
    return (products.join(ids, "product_id", "left_semi")
            .select("product_id", "initial_price", F.col("cost_price").alias("product_cost")))


def features_latest(products: DataFrame, latest: DataFrame, promotions: DataFrame,
                    ids: DataFrame) -> DataFrame:
    """Model inputs of each candidate from its latest orders, list price and bands.

    One row per candidate in the catalogue, times each of its latest orders (or one
    NULL order), times each of its promotions (or one NULL promotion). Ratings are
    scaled to 0..1; a vendor score that is not a plain decimal becomes NULL.
    """
    prices = candidate_product_prices(products, ids)
    orders = (latest.join(ids, "product_id", "left_semi")
              .select("product_id", "order_id",
                      nan_to_null("inventory_rate").alias("inventory_rate"),
                      scale_rating("product_score").alias("product_score"),
                      scale_rating(plain_decimal("vendor_score")).alias("shop_score"),
                      F.col("effect_time_left").alias("active_time_left")))
    bands = price_bands_for_ids(promotions, ids)
    return (prices.join(orders, "product_id", "left")
            .join(bands, "product_id", "left")
            .withColumn("target_price", F.lit(0.0))
            .select(*FEATURE_ROW_COLUMNS))


def inputs_for_latest(products: DataFrame, latest: DataFrame) -> DataFrame:
    """The six model inputs of each latest order whose product is in the catalogue."""
    catalogue = products.select("product_id", "initial_price",
                                F.col("cost_price").alias("product_cost"))
    orders = latest.select("product_id", "order_id",
                           nan_to_null("inventory_rate").alias("inventory_rate"),
                           scale_rating("product_score").alias("product_score"),
                           scale_rating(plain_decimal("vendor_score")).alias("shop_score"),
                           F.col("effect_time_left").alias("active_time_left"))
    return catalogue.join(orders, "product_id", "inner").select("product_id", "order_id", *FEATURES)


def features_for_latest(products: DataFrame, latest: DataFrame, promotions: DataFrame) -> DataFrame:
    """:func:`features_latest` when the candidates are every product in ``latest``.

    The candidate set is the latest-order table itself, so no id set is derived and
    semi-joined: catalogue rows are inner-joined to the latest orders (which also drops
    candidates missing from the catalogue) and then left-joined to the promotions.
    """
    bands = promotions.select("promotion_id", "product_id", "highest_price", "lowest_price")
    return (inputs_for_latest(products, latest)
            .join(bands, "product_id", "left")
            .withColumn("target_price", F.lit(0.0))
            .select(*FEATURE_ROW_COLUMNS))


def features_latest_active_bands(products: DataFrame, latest: DataFrame, promotions: DataFrame,
                                 ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """As :func:`features_latest`, with bands only from promotions running at ``as_of``."""
    return features_latest(products, latest, active_promotions(promotions, as_of), ids)


def model_feature_vectors(features: DataFrame) -> DataFrame:
    """The six inputs of each feature row as one ordered array (NULLs kept)."""
    return features.select("product_id", "order_id", "promotion_id",
                           F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                           "highest_price", "lowest_price")


def legacy_candidates(orders: DataFrame, products: DataFrame, promotions: DataFrame,
                      n: int, as_of: dt.datetime) -> DataFrame:
    """Most-ordered products present in the catalogue with an unexpired promotion."""
    top = top_ordered_products(order_counts(orders), n).select("product_id")
    unexpired = unexpired_promotions(promotions, as_of).select("product_id")
    present = products.select("product_id").join(candidate_ids(top, n), "product_id", "left_semi")
    return unexpired.join(candidate_ids(present, n), "product_id", "left_semi").distinct()


def avg_product_features(orders: DataFrame, products: DataFrame, promotions: DataFrame,
                         n: int, as_of: dt.datetime) -> DataFrame:
    """Legacy inputs: per-product averages over all orders of the legacy candidates.

    Averages skip NULL and NaN; ratings stay unscaled. The averages are map-side
    combined, so a hot product is reduced before its rows are shuffled.
    """
    ids = candidate_ids(legacy_candidates(orders, products, promotions, n, as_of), n)
    joined = orders_with_products(orders.join(ids, "product_id", "left_semi"),
                                  products.join(ids, "product_id", "left_semi"))
    return (joined.groupBy("product_id")
            .agg(F.first("initial_price").alias("initial_price"),
                 F.avg(nan_to_null("inventory_rate")).alias("inventory_rate"),
                 F.avg(nan_to_null("product_score")).alias("product_score"),
                 F.avg(plain_decimal("vendor_score")).alias("shop_score"),
                 F.first("cost_price").alias("product_cost"))
            .select("product_id", "initial_price", "inventory_rate", "product_score",
                    "shop_score", "product_cost"))


def features_averaged(averages: DataFrame, promotions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Legacy inputs joined by product to each running promotion's band and progress."""
    running = (active_promotions(promotions, as_of)
               .select("product_id", "promotion_id", "highest_price", "lowest_price",
                       elapsed_fraction(as_of, "effect_time", "expire_time")
                       .alias("active_time_left")))
    return (averages.join(running, "product_id", "left")
            .withColumn("target_price", F.lit(0.0))
            .select("product_id", "promotion_id", *FEATURES, "highest_price", "lowest_price",
                    "target_price"))
