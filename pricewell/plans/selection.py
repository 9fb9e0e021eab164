"""Candidate selection and feature assembly, as jobs over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricewell.operators import bands
from pricewell.operators import features as feat
from pricewell.operators import orders as ords
from pricewell.operators import promotions as promos
from pricewell.plans.inputs import AS_OF, CANDIDATES, VENDOR, Inputs, read_inputs
from pricewell.session import shared_dir
from pricewell.sources import tables
from pricewell.sources.snapshots import materialize


def last_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest order time of every traded product."""
    return ords.last_order_time(tables.order_snapshots(spark, tables_dir))


def latest_order_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's orders at its latest time that still have sale time left."""
    return ords.latest_order_snapshot(tables.order_snapshots(spark, tables_dir))


def recent_candidates(inputs: Inputs, n: int = CANDIDATES) -> DataFrame:
    """The repricing candidates: products of the ``n`` newest latest-order rows."""
    return ords.top_recent_products(ords.latest_order_snapshot(inputs.orders), n)


def top_recent_products(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Ids of the most recently traded products with sale time left, with their slots."""
    return recent_candidates(read_inputs(spark, tables_dir), n)


def order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct timed orders per product."""
    return ords.order_counts(tables.order_snapshots(spark, tables_dir))


def top_ordered_products(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """The most ordered products: the legacy candidate selector."""
    return ords.top_ordered_products(ords.order_counts(tables.order_snapshots(spark, tables_dir)), n)


def active_promotions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Promotions running at ``as_of``."""
    return promos.active_promotions(tables.promotions(spark, tables_dir), as_of)


def unexpired_promotions(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Promotions not yet expired at ``as_of``, including those not started."""
    return promos.unexpired_promotions(tables.promotions(spark, tables_dir), as_of)


def promotion_progress(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Share of each promotion's period elapsed at ``as_of``."""
    return promos.promotion_progress(tables.promotions(spark, tables_dir), as_of)


def vendor_promoted_products(spark: SparkSession, tables_dir: str, user_id: int = VENDOR,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """One vendor's products with a running promotion: the alternative selector."""
    return promos.vendor_promoted_products(tables.products(spark, tables_dir),
                                           tables.promotions(spark, tables_dir), user_id, as_of)


def overlapping_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one product's promotions whose periods overlap."""
    return promos.overlapping_promotions(tables.promotions(spark, tables_dir))


def price_bands_for_ids(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Every promotion band of the recent candidates, with no time filter."""
    inputs = read_inputs(spark, tables_dir)
    ids = feat.candidate_ids(recent_candidates(inputs, n), n)
    return feat.price_bands_for_ids(inputs.promotions, ids)


def candidate_product_prices(spark: SparkSession, tables_dir: str,
                             n: int = CANDIDATES) -> DataFrame:
    """List price and cost of the recent candidates."""
    inputs = read_inputs(spark, tables_dir)
    ids = feat.candidate_ids(recent_candidates(inputs, n), n)
    return feat.candidate_product_prices(inputs.products, ids)


def recent_features(inputs: Inputs, n: int = CANDIDATES,
                    bands_as_of: dt.datetime | None = None) -> DataFrame:
    """Feature rows of the recent candidates; optionally only running promotions give bands."""
    # written once: both the candidates and their features come from these rows
    latest = materialize(ords.latest_order_snapshot(inputs.orders),
                         f"{shared_dir(inputs.orders.sparkSession)}/pricewell/work/latest-orders")
    ids = feat.candidate_ids(ords.top_recent_products(latest, n), n)
    promotions = inputs.promotions
    if bands_as_of is not None:
        promotions = promos.active_promotions(promotions, bands_as_of)
    return feat.features_latest(inputs.products, latest, promotions, ids)


def features_latest(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """Model inputs of the recent candidates from latest orders, prices and every band."""
    return recent_features(read_inputs(spark, tables_dir), n)


def candidate_features_active_bands(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                                    as_of: dt.datetime = AS_OF) -> DataFrame:
    """Candidate features where only promotions running at ``as_of`` give bands."""
    return recent_features(read_inputs(spark, tables_dir), n, bands_as_of=as_of)


def model_feature_vectors(spark: SparkSession, tables_dir: str, n: int = CANDIDATES) -> DataFrame:
    """The six model inputs of each candidate feature row as one vector."""
    return feat.model_feature_vectors(features_latest(spark, tables_dir, n))


def orders_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order with its product's catalogue row."""
    return ords.orders_with_products(tables.order_snapshots(spark, tables_dir),
                                     tables.products(spark, tables_dir))


def averaged_features(inputs: Inputs, n: int = CANDIDATES, as_of: dt.datetime = AS_OF) -> DataFrame:
    return feat.avg_product_features(inputs.orders, inputs.products, inputs.promotions, n, as_of)


def avg_product_features(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Legacy per-product averages for most-ordered products with an unexpired promotion."""
    return averaged_features(read_inputs(spark, tables_dir), n, as_of)


def features_averaged(spark: SparkSession, tables_dir: str, n: int = CANDIDATES,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """Legacy model inputs joined by product to the running promotion's band and progress."""
    inputs = read_inputs(spark, tables_dir)
    return feat.features_averaged(averaged_features(inputs, n, as_of), inputs.promotions, as_of)


def promotion_order_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders during each promotion against the period before, to see which promotions sell."""
    return promos.promotion_order_uplift(tables.promotions(spark, tables_dir), tables.order_snapshots(spark, tables_dir))


def effective_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one price band in force for each product at any time, from its overlapping promotions."""
    return bands.effective_price_bands(tables.promotions(spark, tables_dir))


def order_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price band in force when each order was placed."""
    return bands.order_price_bands(tables.order_snapshots(spark, tables_dir), effective_price_bands(spark, tables_dir))
