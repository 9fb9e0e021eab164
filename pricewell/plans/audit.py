"""Audit and data-quality jobs over the repricing inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import audits, trends
from pricewell.operators import model as mdl
from pricewell.plans.inputs import AS_OF, CANDIDATES, read_inputs
from pricewell.plans.selection import recent_features
from pricewell.session import job_dir
from pricewell.sources import snapshots, tables


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and promotions that point at products missing from the catalogue."""
    i = read_inputs(spark, tables_dir)
    return audits.orphan_orders(i.orders, i.promotions, i.products)


def non_candidate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products that repricing cannot pick, with the reason."""
    i = read_inputs(spark, tables_dir)
    return audits.non_candidate_products(i.products, i.orders)


def late_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: orders, late arrivals and the worst delay in hours."""
    return audits.late_order_audit(tables.order_snapshots(spark, tables_dir))


def promotion_coverage_by_vendor(spark: SparkSession, tables_dir: str,
                                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per vendor: the share of products with a running promotion."""
    i = read_inputs(spark, tables_dir)
    return audits.promotion_coverage_by_vendor(i.products, i.promotions, as_of)


def feature_drift_vs_model(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                           model_key: str = mdl.DEFAULT_KEY) -> DataFrame:
    """Candidate feature averages against the current model's training statistics."""
    i = read_inputs(spark, tables_dir)
    return audits.feature_drift(recent_features(i, n), mdl.load_model(i.models, model_key))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current prices per vendor."""
    return audits.approx_price_quantiles(tables.products(spark, tables_dir))


def approx_distinct_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products ordered per day, with exact order rows."""
    return audits.approx_distinct_products_per_day(tables.order_snapshots(spark, tables_dir))


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing values of each order column."""
    return audits.count_non_null(tables.order_snapshots(spark, tables_dir))


def feature_null_audit(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Candidate feature rows lacking each model input."""
    return audits.feature_null_audit(recent_features(read_inputs(spark, tables_dir), n))


def clip_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's sale time left clipped to [0, 1]."""
    return audits.clip_scores(tables.order_snapshots(spark, tables_dir))


def scale_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's product and vendor ratings as shares of 5."""
    return audits.scale_ratings(tables.order_snapshots(spark, tables_dir))


def cost_from_margin(spark: SparkSession, tables_dir: str, gross_margin: float = 0.2) -> DataFrame:
    """Each product's cost implied by its list price and a gross margin."""
    return audits.product_costs(tables.products(spark, tables_dir), gross_margin)


def daily_pay_counts_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paid orders per vendor and day from the order snapshots."""
    i = read_inputs(spark, tables_dir)
    return audits.daily_pay_counts_from_orders(i.orders, i.products)


def validate_order_snapshots(spark: SparkSession, tables_dir: str,
                             out_root: str | None = None) -> DataFrame:
    """Load orders with a declared schema, drop repeats, type ratings, quarantine bad rows.

    Accepted rows are written to a clean table and rejected rows, with their reason,
    to a quarantine table; the clean table is returned.
    """
    out_root = out_root or job_dir(spark, "validate_orders", tables_dir)
    checked_path = f"{out_root}/checked"
    checked = spark.read.parquet(snapshots.write_table(
        audits.validate_orders(tables.order_snapshots(spark, tables_dir)), checked_path))
    clean = snapshots.write_table(audits.accepted_orders(checked), f"{out_root}/clean")
    snapshots.write_table(audits.rejected_orders(checked), f"{out_root}/quarantine")
    return spark.read.parquet(clean)


def vendor_sales_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's daily payment counts, split into periods of steady sales."""
    return trends.sales_shifts(tables.daily_pay_counts(spark, tables_dir))


def trailing_active_products(spark: SparkSession, tables_dir: str, days: int = 28, out_root: str | None = None) -> DataFrame:
    """About how many distinct products sold in the 28 days up to each date.

    Each run stores summaries of the orders that arrived since the last one, late orders
    included, beside the stored ones, and combines them all.
    """
    out_root = out_root or job_dir(spark, "product_sketches", tables_dir)
    orders = tables.order_snapshots(spark, tables_dir)
    stored = [snapshots.version_folder(spark, out_root, v) for v in snapshots.committed_versions(spark, out_root)]
    if stored:
        # rows of the very last moment are summarized again: they may not have been complete, and can't count twice
        orders = orders.where(F.col("ingested_at") >= spark.read.parquet(*stored).agg(F.max("arrived")).first()[0])
    newest = orders.agg(F.max("ingested_at")).first()[0]
    if newest is not None:
        fresh = trends.product_sketches(orders).withColumn("arrived", F.lit(newest).cast("timestamp_ntz"))
        stored.append(snapshots.write_snapshot(fresh, out_root, f"{len(stored):06d}"))
    sketches = spark.read.parquet(*stored) if stored else trends.product_sketches(orders)
    return trends.trailing_products(sketches, days)
