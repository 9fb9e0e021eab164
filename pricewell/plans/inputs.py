"""The repricing job's inputs and default parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.schemas import PRODUCTS
from pricewell.sources import registry, snapshots, tables

# Default parameters of the repricing jobs.
AS_OF = dt.datetime(2025, 8, 1)
CANDIDATES = 1000
MIN_PRICE = 0.0
MAX_PRICE = 1000.0
VENDOR = 1


@dataclass(frozen=True)
class Inputs:
    products: DataFrame
    orders: DataFrame
    promotions: DataFrame
    models: DataFrame


def read_inputs(spark: SparkSession, tables_dir: str, ingested_by: dt.datetime | None = None,
                registry_root: str | None = None, products_root: str | None = None) -> Inputs:
    """The four repricing tables, read with declared schemas.

    ``registry_root`` adds the models that training jobs registered there, so the newest
    version prices. ``products_root`` takes the catalogue from the product snapshot that a
    repricing run wrote last there, so runs can follow on each other.

    ``ingested_by`` keeps only order rows that had arrived by that moment, for
    point-in-time replays; the filter reaches the Parquet scan.
    """
    orders = tables.order_snapshots(spark, tables_dir)
    if ingested_by is not None:
        orders = orders.where(F.col("ingested_at") <= F.lit(ingested_by).cast("timestamp_ntz"))
    products, models = tables.products(spark, tables_dir), tables.models(spark, tables_dir)
    if products_root is not None:
        products = snapshots.read_snapshot(spark, products_root, schema=PRODUCTS)
    if registry_root is not None:
        models = models.unionByName(registry.read_registry(spark, registry_root))
    return Inputs(products, orders, tables.promotions(spark, tables_dir), models)
