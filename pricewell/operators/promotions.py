"""Promotion operators: time filters, progress, vendor selection and overlaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import elapsed_fraction, parse_legacy_time, to_micros

def _moment(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def active_promotions(promotions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Promotions running at ``as_of``: start <= as_of <= expiry, both inclusive.

    NULL times never qualify, and a period that ends before it starts never does.
    """
    moment = _moment(as_of)
    return promotions.where((F.col("effect_time") <= moment) & (moment <= F.col("expire_time")))


def unexpired_promotions(promotions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Promotions with expiry at or after ``as_of``, including ones not yet started."""
    return promotions.where(F.col("expire_time") >= _moment(as_of))


def promotion_progress(promotions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of each promotion's period elapsed at ``as_of`` (NULL for zero length)."""
    return promotions.select(
        "promotion_id", "product_id",
        elapsed_fraction(as_of, "effect_time", "expire_time").alias("elapsed_fraction"))


def vendor_promoted_products(products: DataFrame, promotions: DataFrame, user_id: int,
                             as_of: dt.datetime) -> DataFrame:
    """One vendor's products with at least one promotion running at ``as_of``."""
    running = active_promotions(promotions, as_of).select("product_id")
    return (products.where(F.col("user_id") == F.lit(user_id))
            .join(running, "product_id", "left_semi")
            .select("product_id", "user_id"))


DAY_MICROS = 86_400_000_000


def overlapping_promotions(promotions: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Pairs of one product's promotions whose periods share an instant.

    A range join on time: each valid promotion is replicated into the fixed-width
    time buckets its period touches, pairs are found by an equi-join on
    (product_id, bucket), and each pair is kept only in the bucket holding its
    overlap start. A product with many promotions therefore compares only those that
    share a bucket, never all of its pairs.
    """
    width = bucket_days * DAY_MICROS
    valid = (promotions
             .where(F.col("effect_time").isNotNull() & F.col("expire_time").isNotNull()
                    & (F.col("effect_time") <= F.col("expire_time")))
             .select("promotion_id", "product_id", "effect_time", "expire_time"))
    bucketed = valid.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(to_micros("effect_time") / width),
                             F.floor(to_micros("expire_time") / width))))
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    start = F.greatest(F.col("a.effect_time"), F.col("b.effect_time"))
    end = F.least(F.col("a.expire_time"), F.col("b.expire_time"))
    pairs = a.join(
        b,
        (F.col("a.product_id") == F.col("b.product_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.promotion_id") < F.col("b.promotion_id"))
        & (F.col("a.effect_time") <= F.col("b.expire_time"))
        & (F.col("b.effect_time") <= F.col("a.expire_time")),
        "inner")
    return (pairs.where(F.col("a.bucket") == F.floor(to_micros(start) / width))
            .select(F.col("a.product_id").alias("product_id"),
                    F.col("a.promotion_id").alias("promotion_id_a"),
                    F.col("b.promotion_id").alias("promotion_id_b"),
                    start.alias("overlap_start"),
                    end.alias("overlap_end")))


def parse_promotion_times(text: DataFrame) -> DataFrame:
    """Promotion times exported as legacy text parsed back into timestamps.

    Text that does not follow the layout raises an error instead of becoming NULL.
    """
    return text.select("promotion_id", parse_legacy_time("effect_time").alias("effect_time"),
                       parse_legacy_time("expire_time").alias("expire_time"))


def promotion_order_uplift(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each promotion's orders while it ran, against the equally long period just before.

    Both are differences of how many of the product's orders came before a moment. That is
    a running total of whole days, plus the orders of the moment's own day, so a product
    with many orders and promotions never has them all paired or in one task.
    """
    start, end = to_micros("effect_time"), to_micros("expire_time")
    moments = (promotions.where(start < end)
               .select("promotion_id", "product_id", F.explode(F.create_map(
                   F.lit("before"), 2 * start - end, F.lit("start"), start, F.lit("end"), end + 1)).alias("edge", "moment"))
               .withColumn("day", F.floor(F.col("moment") / DAY_MICROS)))
    placed = (orders.where(F.col("order_time").isNotNull()).select("product_id", "order_id", "order_time").distinct()
              .select("product_id", to_micros("order_time").alias("at"))
              .withColumn("day", F.floor(F.col("at") / DAY_MICROS)))
    days = (placed.groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"))
            .union(moments.select("product_id", "day", F.lit(0).cast("long")).distinct())
            .groupBy("product_id", "day").agg(F.sum("n").alias("n")))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    same_day = (moments.join(placed, ["product_id", "day"]).where("at < moment")
                .groupBy("promotion_id", "edge").agg(F.count(F.lit(1)).alias("that_day")))
    total = F.col("earlier") + F.coalesce("that_day", F.lit(0))
    counts = (moments.join(days, ["product_id", "day"]).join(same_day, ["promotion_id", "edge"], "left")
              .groupBy("promotion_id", "product_id")
              .agg(*(F.max(F.when(F.col("edge") == e, total)).alias(e) for e in ("before", "start", "end"))))
    during, before = F.col("end") - F.col("start"), F.col("start") - F.col("before")
    return counts.select("promotion_id", "product_id", during.alias("orders_during"), before.alias("orders_before"),
                         F.try_divide(during, before).alias("uplift"))
