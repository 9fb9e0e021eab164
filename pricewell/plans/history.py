"""A series of repricing runs replayed at once, to get every product's price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import from_micros
from pricewell.operators import features as feat
from pricewell.operators import model as mdl
from pricewell.operators import orders as ords
from pricewell.operators import pricing
from pricewell.plans.inputs import CANDIDATES, MAX_PRICE, MIN_PRICE, Inputs, read_inputs
from pricewell.plans.reprice import price_rows
from pricewell.session import job_dir
from pricewell.sources import snapshots

FIRST_RUN, LAST_RUN = dt.datetime(2025, 1, 13), dt.datetime(2025, 9, 29)
WEEK = dt.timedelta(days=7)
EPOCH = dt.datetime(1970, 1, 1)


def prices_by_run(inputs: Inputs, work: str, first_run: dt.datetime, interval: dt.timedelta, runs: int, n: int = CANDIDATES,
                  model_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    """New price of each candidate in each run (``run``, from 0), as if only earlier arrivals were known.

    The orders are read once, whatever the number of runs, and an order row is priced once
    although it may be a product's latest for many runs.
    """
    usable = F.col("effect_time_left") >= 0
    latest = snapshots.materialize(ords.latest_orders_by_run(inputs.orders, first_run, interval, runs).where(usable),
                                   f"{work}/latest-by-run")
    seen = latest.select("product_id", "order_time", F.explode(F.sequence("from_run", F.col("to_run") - 1)).alias("run"))
    place = F.row_number().over(Window.partitionBy("run").orderBy(F.col("order_time").desc(), "product_id"))
    chosen = snapshots.materialize(seen.withColumn("place", place).where(F.col("place") <= n).select("run", "product_id").distinct(),
                                   f"{work}/candidates")
    ids = feat.candidate_ids(chosen, n * runs)
    rows = price_rows(feat.features_latest(inputs.products, latest, inputs.promotions, ids),
                      mdl.load_model(inputs.models, model_key), min_price, max_price)
    by_order = rows.groupBy("product_id", "order_id").agg(F.min("price").alias("price"))
    spans = latest.select("product_id", "order_id", F.explode(F.sequence("from_run", F.col("to_run") - 1)).alias("run"))
    return (spans.join(chosen, ["product_id", "run"], "left_semi").join(by_order, ["product_id", "order_id"])
            .groupBy("run", "product_id").agg(F.min("price").alias("new_price")).where(F.col("new_price").isNotNull()))


def reprice_price_history(spark: SparkSession, tables_dir: str, first_run: dt.datetime = FIRST_RUN, last_run: dt.datetime = LAST_RUN,
                          interval: dt.timedelta = WEEK, n: int = CANDIDATES, model_key: str = mdl.DEFAULT_KEY,
                          min_price: float = MIN_PRICE, max_price: float = MAX_PRICE, out_root: str | None = None,
                          registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """Replay the regular repricing runs, each starting from the prices that the run before left.

    Every run uses the orders that had arrived by its time. Returns a row per run and
    product priced in it, and writes the product table as it stands after the last run.
    ``products_root`` starts from the table that an earlier repricing run wrote there.
    """
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    runs = (last_run - first_run) // interval + 1
    version = f"history-{first_run:%Y%m%d%H%M%S}-{runs}x{int(interval.total_seconds())}-n{n}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    prices = prices_by_run(inputs, f"{out_root}/work", first_run, interval, runs, n, model_key, min_price, max_price)
    stored = inputs.products.select("product_id", "current_price")
    earlier = Window.partitionBy("product_id").orderBy("run")
    since = int((first_run - EPOCH) / dt.timedelta(microseconds=1))
    run_time = from_micros(F.lit(since) + F.col("run").cast("long") * F.lit(int(interval / dt.timedelta(microseconds=1))))
    history = snapshots.materialize(
        prices.join(stored, "product_id")
        .withColumn("old_price", F.when(F.row_number().over(earlier) == 1, F.col("current_price")).otherwise(F.lag("new_price").over(earlier)))
        .select(run_time.alias("run_time"), "product_id", "old_price", "new_price"), f"{out_root}/history")
    last = history.groupBy("product_id").agg(F.max_by("new_price", "run_time").alias("new_price"))
    snapshots.write_snapshot(pricing.apply_price_updates(inputs.products, last).drop("applied"), f"{out_root}/products", version)
    return history
