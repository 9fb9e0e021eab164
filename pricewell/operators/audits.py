"""Audits and reports over the catalogue, orders, promotions and candidate features.

Each audit reduces the large tables with map-side-combined aggregates before any
join, so skewed products are collapsed to one row before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.scalars import clip_unit, cost_from_margin, micros_between, plain_decimal
from pricewell.operators.model import PriceModel
from pricewell.operators.orders import distinct_orders, latest_order_snapshot
from pricewell.operators.promotions import active_promotions
from pricewell.schemas import FEATURES

HOUR_MICROS = 3_600_000_000


def orphan_orders(orders: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by orders or promotions but missing from the catalogue."""
    order_side = (orders.groupBy("product_id")
                  .agg(F.countDistinct("order_id").alias("orders"),
                       F.min("order_time").alias("first_order_time"),
                       F.max("order_time").alias("last_order_time")))
    promo_side = promotions.groupBy("product_id").agg(F.count(F.lit(1)).alias("promotions"))
    named = order_side.join(promo_side, "product_id", "full_outer")
    return (named.join(products.select("product_id"), "product_id", "left_anti")
            .select("product_id",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("promotions"), F.lit(0)).cast("bigint").alias("promotions"),
                    "first_order_time", "last_order_time"))


def non_candidate_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalogue products repricing cannot pick, with the reason."""
    order_state = (orders.groupBy("product_id")
                   .agg(F.count("order_time").alias("_timed")))
    usable = latest_order_snapshot(orders).select("product_id").distinct()
    reason = (F.when(F.col("_timed").isNull(), "no_orders")
              .when(F.col("_timed") == 0, "no_order_time")
              .otherwise("period_over"))
    return (products.select("product_id")
            .join(usable, "product_id", "left_anti")
            .join(order_state, "product_id", "left")
            .select("product_id", reason.alias("reason")))


def late_order_audit(orders: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per order day: distinct orders, those ingested more than ``late_hours`` late, worst delay."""
    # Repeats are exact copies, so deduplicating only the columns used keeps the shuffle narrow.
    timed = distinct_orders(orders.where(F.col("order_time").isNotNull())
                            .select("order_id", "order_time", "ingested_at"))
    delay = micros_between("order_time", "ingested_at")
    return (timed.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(delay > F.lit(int(late_hours * HOUR_MICROS)), 1)).alias("late_orders"),
                 (F.max(delay) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours")))


def promotion_coverage_by_vendor(products: DataFrame, promotions: DataFrame,
                                 as_of: dt.datetime) -> DataFrame:
    """Per vendor: products, those with a running promotion, and the share."""
    running = active_promotions(promotions, as_of).select("product_id").distinct()
    marked = (products.where(F.col("user_id").isNotNull()).select("product_id", "user_id")
              .join(running.withColumn("_promoted", F.lit(1)), "product_id", "left"))
    return (marked.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count("_promoted").alias("promoted"))
            .withColumn("share", F.col("promoted") / F.col("products")))


def feature_drift(features: DataFrame, model: PriceModel) -> DataFrame:
    """Candidate feature averages against the model's training statistics."""
    means = features.agg(*[F.avg(c).alias(c) for c in FEATURES])
    stacked = means.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("feature"), F.col(c).alias("candidate_mean"))
        for i, c in enumerate(FEATURES)])).alias("s")).select("s.*")
    stats = F.array(*[F.struct(F.lit(float(model.feature_mean[i])).alias("m"),
                               F.lit(float(model.feature_std[i])).alias("s"))
                      for i in range(len(FEATURES))])
    stat = stats[F.col("i")]
    return stacked.select(
        "feature", "candidate_mean", stat["m"].alias("model_mean"),
        F.when(stat["s"] != 0, F.try_divide(F.col("candidate_mean") - stat["m"], stat["s"]))
        .alias("shift"))


def approx_price_quantiles(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vendor: exact count of current prices, approximate median and 90th percentile."""
    q = F.percentile_approx("current_price", [0.5, 0.9], accuracy)
    return (products.where(F.col("user_id").isNotNull() & F.col("current_price").isNotNull())
            .groupBy("user_id")
            .agg(F.count("current_price").alias("n"), q.alias("_q"))
            .select("user_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_products_per_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order day: exact rows and a HyperLogLog++ count of distinct products."""
    return (orders.where(F.col("order_time").isNotNull())
            .groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("product_id", rsd).alias("products")))


ORDER_VALUE_COLUMNS = ["order_time", "inventory_rate", "product_score", "vendor_score",
                       "effect_time_left"]


def count_non_null(orders: DataFrame) -> DataFrame:
    """Row count and non-NULL count of each order column (NaN and empty text count)."""
    return orders.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count(c).alias(c) for c in ORDER_VALUE_COLUMNS])


def feature_null_audit(features: DataFrame) -> DataFrame:
    """Rows and products lacking each model input, and lacking any input."""
    missing = [F.col(c).isNull() | F.isnan(F.col(c)) for c in FEATURES]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    checks = F.array(*[F.struct(F.lit(c).alias("feature"), m.alias("is_null"))
                       for c, m in zip(FEATURES + ["any"], missing + [any_missing])])
    exploded = features.select("product_id", F.explode(checks).alias("c")).select("product_id", "c.*")
    return (exploded.groupBy("feature")
            .agg(F.count(F.when(F.col("is_null"), 1)).alias("null_rows"),
                 F.countDistinct(F.when(F.col("is_null"), F.col("product_id"))).alias("products")))


def clip_scores(orders: DataFrame, column: str = "effect_time_left") -> DataFrame:
    """One row per order with ``column`` clipped to [0, 1]."""
    return distinct_orders(orders.select("order_id", column)).select(
        "order_id", clip_unit(column).alias("clipped"))


def scale_ratings(orders: DataFrame, max_score: float = 5.0) -> DataFrame:
    """One row per order with both ratings as shares of ``max_score``."""
    parsed = plain_decimal("vendor_score")
    return distinct_orders(orders.select("order_id", "product_score", "vendor_score")).select(
        "order_id",
        (F.col("product_score") / F.lit(max_score)).alias("product_score"),
        (parsed / F.lit(max_score)).alias("shop_score"),
        (~(F.col("vendor_score").isNotNull() & parsed.isNull())).alias("vendor_score_valid"))


def product_costs(products: DataFrame, gross_margin: float = 0.2) -> DataFrame:
    """Each product's cost implied by its list price and a gross margin."""
    return products.select("product_id", "initial_price",
                           cost_from_margin("initial_price", gross_margin).alias("product_cost"))


def daily_pay_counts_from_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct paid orders per vendor and order day.

    Orders are first reduced to distinct counts per (product, day): an order belongs to
    one product, so summing those counts over a vendor's products is exact. Only the
    reduced rows are joined to the catalogue, so a hot product never skews the join.
    """
    per_product = (orders.where(F.col("order_time").isNotNull())
                   .groupBy("product_id", F.to_date("order_time").alias("trade_date"))
                   .agg(F.countDistinct("order_id").alias("_n")))
    vendors = products.where(F.col("user_id").isNotNull()).select("product_id", "user_id")
    return (per_product.join(vendors, "product_id", "inner")
            .groupBy("user_id", "trade_date")
            .agg(F.sum("_n").cast("bigint").alias("pay_count")))


def validate_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with a rejection reason (NULL when accepted) and typed vendor score."""
    parsed = plain_decimal("vendor_score")
    reason = (F.when(F.col("order_time").isNull(), "null_order_time")
              .when(F.isnan("inventory_rate"), "nan_inventory_rate")
              .when(F.col("vendor_score").isNotNull() & parsed.isNull(), "bad_vendor_score"))
    return distinct_orders(orders).withColumn("reason", reason).withColumn("vendor_score_num", parsed)


CLEAN_ORDER_COLUMNS = ["order_id", "product_id", "order_time", "inventory_rate", "product_score",
                       "vendor_score", "effect_time_left", "ingested_at"]


def accepted_orders(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNull())
            .withColumn("vendor_score", F.col("vendor_score_num"))
            .select(*CLEAN_ORDER_COLUMNS))


def rejected_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "order_id", "product_id", "order_time", "inventory_rate", "product_score", "vendor_score",
        "effect_time_left", "ingested_at", "reason")
