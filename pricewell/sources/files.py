"""CSV and JSON readers and writers used by the jobs.

Writers produce folders of part files through Spark's committed writes; readers take
a declared schema wherever the layout is known, and infer only where the caller asks
for header names and inferred types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.sources import snapshots

PRICE_JSON = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("tarPrice", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def write_price_json(prices: DataFrame, path: str, message: str = "success") -> str:
    """Write one JSON line per price: product_id, tarPrice and a message; return the folder."""
    records = prices.select("product_id", F.col("new_price").alias("tarPrice"),
                            F.lit(message).alias("message"))
    return snapshots.write_table(records, path, fmt="json")




def read_price_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRICE_JSON).json(path)




def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV taking column names from the header and inferring types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_daily_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported daily-count CSV (header names, inferred types) as typed columns.

    Header names are matched without regard to case, so ``"User_id","Date","Pay_count"``
    becomes user_id, trade_date and pay_count.
    """
    raw = read_csv_inferred(spark, path)
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(F.col(by_lower["user_id"]).cast("bigint").alias("user_id"),
                      F.col(by_lower["date"]).cast("date").alias("trade_date"),
                      F.col(by_lower["pay_count"]).cast("bigint").alias("pay_count"))


TRAINING_CSV = T.StructType([T.StructField(c, T.DoubleType()) for c in
                             ["initial_price", "inventory_rate", "product_score", "shop_score",
                              "active_time_left", "product_cost", "target_price"]])
CORRUPT = "_corrupt_record"


def read_training_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read labelled training CSV files: (typed rows, rejected lines with their file).

    The header line of each file is skipped whatever its names, and the seven fields are
    bound by position to the declared schema. Lines that do not fit it (wrong field
    count, non-numeric or empty fields) are kept whole in a corrupt-record column and
    returned separately for quarantine.
    """
    schema = T.StructType(TRAINING_CSV.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True).option("recursiveFileLookup", True).csv(path)
           .withColumn("file_name", F.input_file_name()))
    incomplete = F.lit(False)
    for c in TRAINING_CSV.fieldNames():
        incomplete = incomplete | F.col(c).isNull() | F.isnan(F.col(c))
    bad = F.col(CORRUPT).isNotNull() | incomplete
    rows = raw.where(~bad).select("file_name", *TRAINING_CSV.fieldNames())
    rejected = raw.where(bad).select("file_name", F.coalesce(F.col(CORRUPT), F.lit("")).alias("line"))
    return rows, rejected


RUN_DATE = "run_date"


def write_dated_csv(df: DataFrame, root: str, run_date: dt.date) -> str:
    """Write rows as CSV with a header under ``root/run_date=YYYY-MM-DD``.

    A rewrite of a run date supersedes that date's earlier export; other run dates
    stay as they are. Returns the written folder.
    """
    path = f"{root.rstrip('/')}/{RUN_DATE}={run_date.isoformat()}"
    return snapshots.write_table(df, path, fmt="csv", options={"header": True})


def read_dated_csv(spark: SparkSession, root: str, schema: T.StructType,
                   run_date: dt.date | None = None) -> DataFrame:
    """Read dated CSV exports with a declared schema, adding ``run_date`` from the folder."""
    dates = sorted(n[len(RUN_DATE) + 1:] for n in snapshots.list_children(spark, root)
                   if n.startswith(f"{RUN_DATE}="))
    if run_date is not None:
        dates = [d for d in dates if d == run_date.isoformat()]
    parts = []
    for d in dates:
        folder = snapshots.latest_attempt(spark, f"{root.rstrip('/')}/{RUN_DATE}={d}")
        if folder is not None:
            parts.append(spark.read.option("header", True).schema(schema).csv(folder)
                         .withColumn(RUN_DATE, F.lit(dt.date.fromisoformat(d))))
    if not parts:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(RUN_DATE, T.DateType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
