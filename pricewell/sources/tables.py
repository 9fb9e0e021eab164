"""Reading the engine's input tables with declared schemas.

A declared schema skips inference, fixes the types (timestamps without time zone,
vendor scores as text) and lets Parquet push filters and prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as stored, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def order_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_snapshots")


def promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "promotions")


def daily_pay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_pay_counts")


def training_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_csv_lines")


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "models")
