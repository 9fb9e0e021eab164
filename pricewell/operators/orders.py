"""Order-side operators: latest orders per product and the candidate selectors.

Order snapshots are the largest table and one product can hold a large share of its
rows, so nothing here moves whole products into one task: aggregates and the ranking
of latest orders reduce rows in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import micros_between, to_micros

ORDER_COLUMNS = ["order_id", "product_id", "order_time", "inventory_rate", "product_score",
                 "vendor_score", "effect_time_left"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order: repeated rows of an order are exact copies, so keep one.

    A plain ``distinct`` groups on the whole row in a hash aggregate (partial on the
    map side), cheaper than keeping the first of each column per order id.
    """
    return orders.distinct()


def last_order_time(orders: DataFrame) -> DataFrame:
    """Latest non-NULL order time of every traded product (repeats cannot change a max)."""
    return (orders.where(F.col("order_time").isNotNull())
            .groupBy("product_id")
            .agg(F.max("order_time").alias("last_order_time")))


def _at_latest_time(orders: DataFrame) -> DataFrame:
    """Rows at their product's latest time.

    Spark drops rows that cannot rank first in every task before the shuffle, so each
    task sends little more than one order per product, however hot the product is.
    """
    newest = Window.partitionBy("product_id").orderBy(F.col("order_time").desc())
    return (orders.where(F.col("order_time").isNotNull())
            .withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank"))


def latest_orders_all(orders: DataFrame) -> DataFrame:
    """Every product's distinct orders at its latest order time, ties kept, unfiltered."""
    return distinct_orders(_at_latest_time(orders))


def latest_order_snapshot(orders: DataFrame) -> DataFrame:
    """Orders at each product's latest time that still have sale time left.

    The time-left filter runs after the latest time is chosen, so a product whose
    latest orders are over never falls back to an older order. A time left of exactly
    0 is kept; NULL is dropped.
    """
    at_latest = _at_latest_time(orders.select(*ORDER_COLUMNS))
    return distinct_orders(at_latest.where(F.col("effect_time_left") >= 0)).select(*ORDER_COLUMNS)


def latest_orders_by_run(orders: DataFrame, first_run: dt.datetime, interval: dt.timedelta, runs: int) -> DataFrame:
    """Each product's latest orders as every one of a series of runs would see them.

    A run sees the order rows that had arrived by its time. One pass finds, per product and
    interval, the latest orders that arrived in it; a later one supersedes them. Returns
    the orders with the runs ``from_run`` to ``to_run`` (numbered from 0, the last one
    excluded) in which they are their product's latest, over or not.
    """
    step = int(interval.total_seconds() * 1_000_000)
    late = micros_between(F.lit(first_run).cast("timestamp_ntz"), "ingested_at")
    arrived = (orders.where(F.col("order_time").isNotNull())
               .withColumn("from_run", F.greatest(F.lit(0), F.ceil(late / step)).cast("int")).where(F.col("from_run") < runs)
               .select(*ORDER_COLUMNS, "from_run"))
    newest = Window.partitionBy("product_id", "from_run").orderBy(F.col("order_time").desc())
    kept = (arrived.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")
            .groupBy(*ORDER_COLUMNS).agg(F.min("from_run").alias("from_run")))
    # few rows per product are left: the latest of each interval
    so_far = Window.partitionBy("product_id").orderBy("from_run").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("product_id").orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    return (kept.withColumn("_at", to_micros("order_time")).withColumn("_latest", F.max("_at").over(so_far))
            .where("_at = _latest").withColumn("to_run", F.coalesce(F.min("from_run").over(later), F.lit(runs)))
            .select(*ORDER_COLUMNS, "from_run", "to_run"))


def idle_since(arrivals: DataFrame, idle: dt.timedelta, begin: int, end: int) -> DataFrame:
    """Products without a new order for ``idle`` by a moment from ``begin`` to before ``end``.

    ``arrivals`` has product_id and, in microseconds, order_at and arrived_at. Returns
    product_id, order_at of the last order and due_at, the moment at which the wait was
    over: no later order had arrived by then. Orders are compared within their day first;
    one row per day then speaks for all later ones, so a hot product is spread out.
    """
    wait, never = F.lit(int(idle / dt.timedelta(microseconds=1))), F.lit(2**63 - 1)
    dated = arrivals.withColumn("day", F.floor(F.col("order_at") / 86_400_000_000))
    later_today = Window.partitionBy("product_id", "day").orderBy(F.desc("order_at")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("product_id", "day").agg(F.min("arrived_at").alias("first"))
            .select("product_id", "day", F.coalesce(F.min("first").over(later_days), never).alias("later")))
    last_today = (dated.groupBy("product_id", "day", "order_at").agg(F.min("arrived_at").alias("arrived_at"))
                  .withColumn("next", F.coalesce(F.min("arrived_at").over(later_today), never))
                  .withColumn("due_at", F.col("order_at") + wait)
                  .where((F.col("next") > F.col("due_at")) & (F.col("arrived_at") <= F.col("due_at"))
                         & (F.col("due_at") >= begin) & (F.col("due_at") < end)))
    return (last_today.join(days, ["product_id", "day"]).where("later > due_at")
            .select("product_id", "order_at", "due_at"))


def top_recent_products(latest: DataFrame, n: int = 1000) -> DataFrame:
    """Products of the first ``n`` latest-order rows, newest first, ids ascending.

    The limit counts rows, so a product with tied latest orders takes several slots.
    Planned as a per-partition top-n merged on one task: bounded by ``n``.
    """
    taken = latest.orderBy(F.col("order_time").desc(), F.col("product_id")).limit(n)
    return (taken.groupBy("product_id")
            .agg(F.max("order_time").alias("order_time"), F.count(F.lit(1)).alias("slots")))


def order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders with a known time per product; 0 when every time is NULL.

    A single distinct aggregate is planned as two map-side-combined aggregations
    keyed first by (product_id, order_id), so a hot product never lands in one task.
    """
    timed_order = F.when(F.col("order_time").isNotNull(), F.col("order_id"))
    return orders.groupBy("product_id").agg(F.countDistinct(timed_order).alias("order_count"))


def top_ordered_products(counts: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` most ordered products, count descending then id ascending."""
    return counts.orderBy(F.col("order_count").desc(), F.col("product_id")).limit(n)


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order with its product's catalogue row (NULLs when missing)."""
    catalogue = products.select("product_id", "user_id", "initial_price", "cost_price")
    return (distinct_orders(orders.select(*ORDER_COLUMNS))
            .join(catalogue, "product_id", "left")
            .select(*ORDER_COLUMNS, "user_id", "initial_price", "cost_price"))
