"""Beyond the regular run: prices to come, where prices come from, and prices for products with gaps in their data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.scalars import nan_to_null
from pricewell.operators import bands
from pricewell.operators import features as feat
from pricewell.operators import model as mdl
from pricewell.operators import orders as ords
from pricewell.operators import pricing
from pricewell.operators.explain import input_contributions
from pricewell.operators.neighbours import nearest_points
from pricewell.plans.inputs import AS_OF, MAX_PRICE, MIN_PRICE, read_inputs
from pricewell.plans.reprice import commit_prices, price_rows
from pricewell.schemas import FEATURES
from pricewell.session import job_dir, shared_dir
from pricewell.sources.snapshots import materialize


def price_schedule(spark: SparkSession, tables_dir: str, now: dt.datetime = AS_OF, model_key: str = mdl.DEFAULT_KEY,
                   min_price: float = MIN_PRICE, max_price: float = MAX_PRICE, registry_root: str | None = None) -> DataFrame:
    """Each traded product's price from ``now`` on, as periods that end when a promotion changes it.

    The price is predicted once, from the orders that had arrived by ``now``. All known
    promotions count, those to come included.
    """
    inputs = read_inputs(spark, tables_dir, ingested_by=now, registry_root=registry_root)
    rows = feat.inputs_for_latest(inputs.products, ords.latest_order_snapshot(inputs.orders))
    scored = mdl.score_with_model(rows, mdl.load_model(inputs.models, model_key))
    clamped = pricing.clamp_predictions(scored, min_price, max_price)
    work = f"{shared_dir(spark)}/pricewell/work/price-schedule"
    prices = materialize(pricing.one_price_per_product(clamped, "clamped").withColumnRenamed("new_price", "unbounded"), f"{work}/prices")
    moments = bands.price_moments(prices, bands.effective_price_bands(inputs.promotions), now)
    return bands.steady_prices(materialize(moments, f"{work}/moments"))


def explain_prices(spark: SparkSession, tables_dir: str, model_key: str = mdl.DEFAULT_KEY,
                   registry_root: str | None = None) -> DataFrame:
    """How much each input raises or lowers the price predicted from every latest order with all inputs."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root)
    rows = feat.inputs_for_latest(inputs.products, ords.latest_order_snapshot(inputs.orders))
    complete = rows.dropna(subset=FEATURES)  # NaN counts as missing
    explained = input_contributions(mdl.load_model(inputs.models, model_key))
    return complete.select("product_id", "order_id", explained.alias("e")).select("product_id", "order_id", F.col("e.*"))


def fill_from_similar(rows: DataFrame, deviations: list[float], work: str) -> DataFrame:
    """Rows of products that never have all inputs, each filled from the most similar complete row.

    ``rows`` has product_id, order_id and the six inputs, NULL where missing. Similarity is
    the distance over the inputs that a row has, each in units of its deviation; inputs that
    don't vary (deviation 0) don't count. Adds donor_order_id and ``distance``. Where no row
    is complete there is no result.
    """
    missing = F.lit(False)
    for c in FEATURES:
        missing = missing | F.col(c).isNull()
    donors = rows.where(~missing)
    gaps = rows.where(missing).join(donors.select("product_id").distinct(), "product_id", "left_anti")
    # rows that have the same inputs form a group, in which missing inputs are all put at 0
    scales = {c: (i, d) for i, (c, d) in enumerate(zip(FEATURES, deviations, strict=True)) if d}
    group = sum((F.when(F.col(c).isNotNull(), 2**i).otherwise(0) for c, (i, _) in scales.items()), F.lit(0)).cast("int")
    axes = [f"axis_{c}" for c in scales]
    queries = materialize(gaps.withColumn("group", group).select("*", *(F.coalesce(F.col(c) / d, F.lit(0.0)).alias(f"axis_{c}")
                                                                        for c, (_, d) in scales.items())), f"{work}/gaps")
    groups = [r["group"] for r in queries.select("group").distinct().collect()]  # at most 64
    points = (donors.withColumn("group", F.explode(F.array(*map(F.lit, groups)).cast("array<int>")))
              .select(F.col("order_id").alias("point_id"), "group",
                      *(F.when(F.col("group").bitwiseAND(2**i) != 0, F.col(c) / d).otherwise(0.0).alias(f"axis_{c}")
                        for c, (i, d) in scales.items())))
    found = nearest_points(queries, points, axes, work)
    given = donors.select(F.col("order_id").alias("point_id"), *(F.col(c).alias(f"donor_{c}") for c in FEATURES))
    return (queries.join(found, ["group", *axes]).join(given, "point_id")
            .select("product_id", "order_id", F.col("point_id").alias("donor_order_id"), F.sqrt("gap").alias("distance"),
                    *(F.coalesce(c, f"donor_{c}").alias(c) for c in FEATURES)))


def reprice_incomplete_products(spark: SparkSession, tables_dir: str, model_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE,
                                max_price: float = MAX_PRICE, out_root: str | None = None, registry_root: str | None = None,
                                products_root: str | None = None) -> DataFrame:
    """Price the traded products that lack a model input, which they borrow from the most similar complete order.

    Returns a row per order so filled. Each product's lowest price goes to a new snapshot of
    the product table.
    """
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"incomplete-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    model = mdl.load_model(inputs.models, model_key)
    rows = feat.inputs_for_latest(inputs.products, ords.latest_order_snapshot(inputs.orders))
    known = materialize(rows.select("product_id", "order_id", *(nan_to_null(c).alias(c) for c in FEATURES)), f"{out_root}/work/inputs")
    filled = fill_from_similar(known, model.feature_std, f"{out_root}/work")
    promotions = inputs.promotions.select("product_id", "highest_price", "lowest_price")
    priced = price_rows(filled.join(promotions, "product_id", "left"), model, min_price, max_price)
    keys = ["product_id", "order_id", "donor_order_id", "distance"]
    report = materialize(priced.groupBy(*keys).agg(F.min("price").alias("new_price")), f"{out_root}/report")
    commit_prices(spark, inputs.products, pricing.one_price_per_product(report, "new_price"), out_root, version)
    return report
