"""The repricing jobs: candidates -> features -> prediction -> clamp -> band -> write-back.

Each job is one lazy plan up to its prices. The model row is fetched once (191
weights) and inlined; ids and features never reach the driver. Write-back produces
a new committed snapshot of the product table with the new current prices and
every other row unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.scalars import plain_decimal, scale_rating
from pricewell.operators import features as feat
from pricewell.operators import model as mdl
from pricewell.operators import orders as ords
from pricewell.operators import pricing
from pricewell.operators import promotions as promos
from pricewell.plans.inputs import (AS_OF, CANDIDATES, MAX_PRICE, MIN_PRICE, VENDOR, Inputs,
                                    read_inputs)
from pricewell.plans.selection import averaged_features, recent_features
from pricewell.schemas import PRODUCTS
from pricewell.session import job_dir
from pricewell.sources import snapshots

POINT_IN_TIME = dt.datetime(2025, 6, 1)

# Most candidates whose models, of about 2 KB each, are broadcast.
BROADCAST_MODELS_MAX = 20_000


def price_rows(features: DataFrame, model: mdl.PriceModel, min_price: float = MIN_PRICE,
               max_price: float = MAX_PRICE) -> DataFrame:
    """Predict, clamp and bound every feature row (columns prediction, clamped, price)."""
    scored = mdl.score_with_model(features, model)
    return pricing.bound_prices(pricing.clamp_predictions(scored, min_price, max_price))


def recent_price_rows(inputs: Inputs, n: int = CANDIDATES, model_key: str = mdl.DEFAULT_KEY,
                      min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    model = mdl.load_model(inputs.models, model_key)
    return price_rows(recent_features(inputs, n), model, min_price, max_price)


def score_prices(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                 model_key: str = mdl.DEFAULT_KEY) -> DataFrame:
    """The default model's prediction for every candidate feature row."""
    inputs = read_inputs(spark, tables_dir)
    scored = mdl.score_with_model(recent_features(inputs, n), mdl.load_model(inputs.models, model_key))
    return scored.select(*pricing.ROW_KEY, "prediction")


def clamp_prediction(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                     min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    """Predictions clamped to the global price range."""
    rows = recent_price_rows(read_inputs(spark, tables_dir), n, min_price=min_price,
                             max_price=max_price)
    return rows.select(*pricing.ROW_KEY, "clamped")


def bound_price(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Clamped predictions bounded by each row's promotion band."""
    return recent_price_rows(read_inputs(spark, tables_dir), n).select(*pricing.ROW_KEY, "price")


def band_outcome_counts(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """How often clamped predictions fall above, inside or below their band."""
    return pricing.band_outcome_counts(recent_price_rows(read_inputs(spark, tables_dir), n))


def recent_prices(inputs: Inputs, n: int = CANDIDATES, model_key: str = mdl.DEFAULT_KEY,
                  min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    return pricing.one_price_per_product(recent_price_rows(inputs, n, model_key, min_price, max_price))


def one_price_per_product(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """The one price written per recent candidate: its lowest bounded price."""
    return recent_prices(read_inputs(spark, tables_dir), n)


def commit_prices(spark: SparkSession, products: DataFrame, prices: DataFrame, out_root: str,
                  version: str) -> DataFrame:
    """Write prices and the updated product snapshot; return the report rows.

    The prices are materialized first (cutting lineage, so the plan runs once), then
    the product snapshot is written as one committed version. The report is read
    back from the written prices with each product's old price.
    """
    prices_path = f"{out_root}/prices/{snapshots.VERSION_PREFIX}{version}"
    written = spark.read.parquet(snapshots.write_table(prices.select("product_id", "new_price"),
                                                       prices_path))
    updated = pricing.apply_price_updates(products, written).drop("applied")
    snapshots.write_snapshot(updated, f"{out_root}/products", version)
    old = products.select("product_id", F.col("current_price").alias("old_price"))
    return written.join(old, "product_id", "inner").select("product_id", "old_price", "new_price")


def report_unparsed_vendor_scores(orders: DataFrame, out_root: str, version: str) -> str:
    """Write the distinct order rows whose vendor score is text but not a number."""
    bad = ords.distinct_orders(
        orders.where(F.col("vendor_score").isNotNull() & plain_decimal("vendor_score").isNull())
        .select("order_id", "product_id", "vendor_score"))
    return snapshots.write_table(bad, f"{out_root}/unparsed_vendor_scores/"
                                      f"{snapshots.VERSION_PREFIX}{version}")


def reprice_recent_products(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                            model_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE,
                            max_price: float = MAX_PRICE, out_root: str | None = None,
                            registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """The repricing job: new prices for the most recently traded products, written back."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"recent-n{n}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    report_unparsed_vendor_scores(inputs.orders, out_root, version)
    prices = recent_prices(inputs, n, model_key, min_price, max_price)
    return commit_prices(spark, inputs.products, prices, out_root, version)


def reprice_with_cost_floor(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                            model_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE,
                            max_price: float = MAX_PRICE, out_root: str | None = None) -> DataFrame:
    """The repricing job with a floor: no product is priced below its unit cost.

    The floor comes after rounding and the promotion band, so a floored price may exceed
    both. Products without a cost get no price, because cost is a model input too.
    """
    inputs = read_inputs(spark, tables_dir)
    version = f"floor-n{n}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    report_unparsed_vendor_scores(inputs.orders, out_root, version)
    costs = inputs.products.select("product_id", "cost_price")
    prices = (recent_prices(inputs, n, model_key, min_price, max_price).join(costs, "product_id")
              .select("product_id", F.greatest("new_price", "cost_price").alias("new_price")))
    return commit_prices(spark, inputs.products, prices, out_root, version)


def all_candidate_price_rows(inputs: Inputs, model: mdl.PriceModel, min_price: float = MIN_PRICE,
                             max_price: float = MAX_PRICE) -> DataFrame:
    """Price rows for every product with a usable latest order (no candidate limit)."""
    latest = ords.latest_order_snapshot(inputs.orders)
    features = feat.features_for_latest(inputs.products, latest, inputs.promotions)
    return price_rows(features, model, min_price, max_price)


def reprice_all_products(spark: SparkSession, tables_dir: str, model_key: str = mdl.DEFAULT_KEY,
                         min_price: float = MIN_PRICE, max_price: float = MAX_PRICE,
                         out_root: str | None = None,
                         registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """Reprice every product whose latest order still has sale time left."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"all-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    model = mdl.load_model(inputs.models, model_key)
    prices = pricing.one_price_per_product(all_candidate_price_rows(inputs, model, min_price, max_price))
    return commit_prices(spark, inputs.products, prices, out_root, version)


def reprice_within_markdown_budget(spark: SparkSession, tables_dir: str, share: float = 0.2, model_key: str = mdl.DEFAULT_KEY,
                                   min_price: float = MIN_PRICE, max_price: float = MAX_PRICE, out_root: str | None = None,
                                   registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """Reprice every product, but keep each vendor's total markdown within a share of its old prices."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"budget{share}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    model = mdl.load_model(inputs.models, model_key)
    prices = pricing.one_price_per_product(all_candidate_price_rows(inputs, model, min_price, max_price))
    old = inputs.products.select("product_id", "user_id", F.col("current_price").alias("old_price"))
    priced = snapshots.materialize(prices.join(old, "product_id"), f"{out_root}/untrimmed")
    trimmed = snapshots.materialize(pricing.within_markdown_budget(priced, share), f"{out_root}/trimmed")
    commit_prices(spark, inputs.products, trimmed, out_root, version)
    return trimmed


def reprice_vendor_products(spark: SparkSession, tables_dir: str, user_id: int = VENDOR,
                            as_of: dt.datetime = AS_OF, model_key: str = mdl.DEFAULT_KEY,
                            min_price: float = MIN_PRICE, max_price: float = MAX_PRICE,
                            out_root: str | None = None,
                            registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """Reprice one vendor's products that have a running promotion."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"vendor{user_id}-{as_of:%Y%m%d%H%M%S}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    chosen = promos.vendor_promoted_products(inputs.products, inputs.promotions, user_id, as_of)
    ids = feat.candidate_ids(chosen)
    # Latest orders are per product, so only the chosen products' orders are needed.
    latest = ords.latest_order_snapshot(inputs.orders.join(ids, "product_id", "left_semi"))
    features = feat.features_latest(inputs.products, latest, inputs.promotions, ids)
    model = mdl.load_model(inputs.models, model_key)
    prices = pricing.one_price_per_product(price_rows(features, model, min_price, max_price))
    return commit_prices(spark, inputs.products, prices, out_root, version)


def reprice_point_in_time(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = POINT_IN_TIME,
                          n: int = CANDIDATES, model_key: str = mdl.DEFAULT_KEY,
                          min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    """The repricing job replayed over only the order rows that had arrived by ``cutoff``."""
    inputs = read_inputs(spark, tables_dir, ingested_by=cutoff)
    prices = recent_prices(inputs, n, model_key, min_price, max_price)
    old = inputs.products.select("product_id", F.col("current_price").alias("old_price"))
    return prices.join(old, "product_id", "inner").select("product_id", "old_price", "new_price")


def keyed_price_rows(inputs: Inputs, n: int = CANDIDATES, default_key: str = mdl.DEFAULT_KEY,
                     min_price: float = MIN_PRICE, max_price: float = MAX_PRICE) -> DataFrame:
    """Price rows of the recent candidates, each scored by its own product model if any.

    A product's key is its id as decimal text. Only the candidates' keys and the
    default key are looked up, so the registry side is filtered before the join.
    """
    features = feat.model_feature_vectors(recent_features(inputs, n))
    spark = features.sparkSession
    own_keys = features.select(F.col("product_id").cast("string").alias("model_key"))
    few = F.broadcast if n <= BROADCAST_MODELS_MAX else (lambda df: df)
    wanted = few(own_keys.union(spark.createDataFrame([(default_key,)], "model_key string")).distinct())
    current = few(mdl.current_models(inputs.models.join(wanted, "model_key", "left_semi")))
    registered = current.select(F.col("model_key").alias("_key"), F.lit(True).alias("_has"))
    with_key = (features.withColumn("_key", F.col("product_id").cast("string"))
                .join(few(registered), "_key", "left")
                .withColumn("model_key", F.when(F.col("_has"), F.col("_key"))
                            .otherwise(F.lit(default_key)))
                .drop("_key", "_has"))
    scored = mdl.score_keyed(with_key, current)
    return pricing.bound_prices(pricing.clamp_predictions(scored, min_price, max_price))


def keyed_model_coverage(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                         default_key: str = mdl.DEFAULT_KEY) -> DataFrame:
    """How many recent candidates their own product model serves, and how many the default."""
    rows = keyed_price_rows(read_inputs(spark, tables_dir), n, default_key)
    served = (rows.select("product_id", "model_key").distinct()
              .withColumn("served_by", F.when(F.col("model_key") == F.col("product_id").cast("string"),
                                              "own").otherwise("default")))
    counts = served.groupBy("served_by").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("products") / total)


def reprice_keyed_models(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                         default_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE,
                         max_price: float = MAX_PRICE, out_root: str | None = None,
                         registry_root: str | None = None, products_root: str | None = None) -> DataFrame:
    """Reprice the recent candidates, each with its own model where one is registered."""
    inputs = read_inputs(spark, tables_dir, registry_root=registry_root, products_root=products_root)
    version = f"keyed-n{n}-{default_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    # Written once: both the prices and the report of the model used read these rows.
    rows = snapshots.materialize(
        keyed_price_rows(inputs, n, default_key, min_price, max_price)
        .select("product_id", "model_key", "version", "price"),
        f"{out_root}/priced-rows/{snapshots.VERSION_PREFIX}{version}")
    used = rows.select("product_id", "model_key", "version").distinct()
    prices = pricing.one_price_per_product(rows)
    report = commit_prices(spark, inputs.products, prices, out_root, version)
    return (report.join(used, "product_id", "inner")
            .select("product_id", "model_key", "version", "old_price", "new_price"))


def legacy_price_rows(inputs: Inputs, n: int = CANDIDATES, as_of: dt.datetime = AS_OF,
                      model_key: str = mdl.DEFAULT_KEY, min_price: float = MIN_PRICE,
                      max_price: float = MAX_PRICE) -> DataFrame:
    rows = feat.features_averaged(averaged_features(inputs, n, as_of), inputs.promotions, as_of)
    rows = (rows.withColumn("product_score", scale_rating("product_score"))
            .withColumn("shop_score", scale_rating("shop_score")))
    return price_rows(rows, mdl.load_model(inputs.models, model_key), min_price, max_price)


def reprice_legacy_averaged(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                            as_of: dt.datetime = AS_OF, model_key: str = mdl.DEFAULT_KEY,
                            min_price: float = MIN_PRICE, max_price: float = MAX_PRICE,
                            out_root: str | None = None) -> DataFrame:
    """The legacy run: most-ordered products, averaged features, running band."""
    inputs = read_inputs(spark, tables_dir)
    version = f"legacy-n{n}-{as_of:%Y%m%d%H%M%S}-{model_key.strip() or 'blank'}"
    out_root = out_root or job_dir(spark, "reprice", tables_dir, version)
    prices = pricing.one_price_per_product(
        legacy_price_rows(inputs, n, as_of, model_key, min_price, max_price))
    return commit_prices(spark, inputs.products, prices, out_root, version)


def write_price_updates(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                        out_root: str | None = None) -> DataFrame:
    """Apply the recent candidates' prices to the product table; report each row's state.

    The updated table is written as one committed snapshot, never over the table
    being read; ``applied`` is true where a price was written.
    """
    inputs = read_inputs(spark, tables_dir)
    version = f"updates-n{n}"
    out_root = out_root or job_dir(spark, "price_updates", tables_dir, version)
    prices_path = f"{out_root}/prices/{snapshots.VERSION_PREFIX}{version}"
    written = spark.read.parquet(snapshots.write_table(recent_prices(inputs, n), prices_path))
    path = snapshots.write_snapshot(pricing.apply_price_updates(inputs.products, written),
                                    f"{out_root}/products", version)
    if not snapshots.is_committed(spark, path):
        raise RuntimeError(f"price update into {path} did not commit")
    schema = T.StructType(PRODUCTS.fields + [T.StructField("applied", T.BooleanType())])
    return snapshots.read_snapshot(spark, f"{out_root}/products", version, schema=schema)


def price_change_report(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Each repriced product's old and new price and the change."""
    inputs = read_inputs(spark, tables_dir)
    return pricing.price_changes(inputs.products, recent_prices(inputs, n))


def below_cost_prices(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Recent candidates whose new price would be under their unit cost."""
    inputs = read_inputs(spark, tables_dir)
    return pricing.below_cost(inputs.products, recent_prices(inputs, n))


def vendor_price_change_summary(spark: SparkSession, tables_dir: str,
                                n: int = CANDIDATES) -> DataFrame:
    """Per vendor: products repriced, raised, lowered and the average relative change."""
    changes = price_change_report(spark, tables_dir, n)
    return (changes.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("repriced"),
                 F.count(F.when(F.col("direction") == "up", 1)).alias("raised"),
                 F.count(F.when(F.col("direction") == "down", 1)).alias("lowered"),
                 F.avg("change_pct").alias("avg_change_pct")))


def export_price_json(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                      out_root: str | None = None) -> DataFrame:
    """Write each new price as a JSON line with a message; read the records back."""
    from pricewell.sources.files import read_price_json, write_price_json

    out_root = out_root or job_dir(spark, "price_json", tables_dir, n)
    path = write_price_json(recent_prices(read_inputs(spark, tables_dir), n), f"{out_root}/prices")
    return read_price_json(spark, path)
