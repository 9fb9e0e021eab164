"""Relational databases over JDBC: parallel reads and an all-or-nothing price write-back.

Reads split the key range into ``num_partitions`` range queries that run in parallel;
column filters such as the vendor id are pushed into each range query's WHERE clause by
Spark's JDBC dialect. Spark's JDBC writer cannot update rows, so the write-back stages
the new prices in parallel and then applies them with one UPDATE in one transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vendor_products(spark: SparkSession, url: str, table: str, user_id: int,
                         lower_bound: int, upper_bound: int, num_partitions: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """One vendor's catalogue rows, read as parallel ranges of product_id."""
    df = spark.read.jdbc(url, table, column="product_id", lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=dict(properties or {}))
    return (df.where(F.col("user_id") == F.lit(user_id))
            .select(F.col("product_id").cast("bigint"), F.col("user_id").cast("bigint"),
                    F.col("initial_price").cast("double"), F.col("cost_price").cast("double"),
                    F.col("current_price").cast("double")))


def jvm_connection(spark: SparkSession, url: str, properties: dict[str, str]):
    """A JDBC connection opened in the driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


UPDATE_SQL = ("UPDATE {table} SET current_price = (SELECT s.new_price FROM {staging} s "
              "WHERE s.product_id = {table}.product_id) "
              "WHERE product_id IN (SELECT product_id FROM {staging})")


def update_prices(spark: SparkSession, prices: DataFrame, url: str, table: str,
                  staging_prefix: str = "price_staging", properties: dict[str, str] | None = None,
                  connect: Callable | None = None, batch_size: int = 10_000) -> bool:
    """Set current_price by product_id in one commit; never inserts. Returns success.

    The prices are written by the executors (JDBC batches) to a staging table created
    for this call only, then one UPDATE joins it to ``table`` inside a single
    transaction, rolled back on failure. The staging table, made by this call, is
    dropped afterwards.
    """
    props = dict(properties or {})
    staging = f"{staging_prefix}_{uuid.uuid4().hex[:12]}"
    (prices.select("product_id", "new_price").write.mode("errorifexists")
     .option("batchsize", batch_size).jdbc(url, staging, properties=props))
    conn = (connect or jvm_connection)(spark, url, props)
    try:
        conn.setAutoCommit(False)
        conn.createStatement().executeUpdate(UPDATE_SQL.format(table=table, staging=staging))
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        return False
    finally:
        conn.setAutoCommit(True)
        conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        conn.close()
