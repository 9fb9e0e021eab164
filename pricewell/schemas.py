"""Declared schemas of the engine's input tables and of the model registry."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("initial_price", T.DoubleType()),
    T.StructField("cost_price", T.DoubleType()),
    T.StructField("current_price", T.DoubleType()),
])

ORDER_SNAPSHOTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("inventory_rate", T.DoubleType()),
    T.StructField("product_score", T.DoubleType()),
    T.StructField("vendor_score", T.StringType()),
    T.StructField("effect_time_left", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promotion_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("highest_price", T.DoubleType()),
    T.StructField("lowest_price", T.DoubleType()),
    T.StructField("effect_time", T.TimestampNTZType()),
    T.StructField("expire_time", T.TimestampNTZType()),
])

DAILY_PAY_COUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("pay_count", T.LongType()),
])

TRAINING_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LAYER = T.StructType([
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])

MODELS = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("saved_at", T.TimestampNTZType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("feature_mean", T.ArrayType(T.DoubleType())),
    T.StructField("feature_std", T.ArrayType(T.DoubleType())),
    T.StructField("label_mean", T.DoubleType()),
    T.StructField("label_std", T.DoubleType()),
    T.StructField("layers", T.ArrayType(LAYER)),
    T.StructField("test_mse", T.DoubleType()),
])

TABLES = {
    "products": PRODUCTS,
    "order_snapshots": ORDER_SNAPSHOTS,
    "promotions": PROMOTIONS,
    "daily_pay_counts": DAILY_PAY_COUNTS,
    "training_csv_lines": TRAINING_CSV_LINES,
    "models": MODELS,
}

# The six model inputs in the order the network consumes them, then the label.
FEATURES = ["initial_price", "inventory_rate", "product_score", "shop_score",
            "active_time_left", "product_cost"]
LABEL = "target_price"
TRAINING_COLUMNS = FEATURES + [LABEL]

# Generated transaction rows, the output of the generation job.
TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("seq", T.LongType()),
    T.StructField("initial_price", T.LongType()),
    T.StructField("inventory_rate", T.DoubleType()),
    T.StructField("total_pay", T.LongType()),
    T.StructField("product_score", T.DoubleType()),
    T.StructField("shop_score", T.DoubleType()),
    T.StructField("active_time_left", T.DoubleType()),
    T.StructField("product_cost", T.DoubleType()),
    T.StructField("target_price", T.DoubleType()),
])
