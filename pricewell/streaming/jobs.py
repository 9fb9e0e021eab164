"""Order-stream jobs: latest orders, repricing, daily counts and validation.

Order snapshots arrive as Parquet files in a landing folder, in arrival order. Every
job reads them with the declared schema, keeps its progress in a checkpoint, and
writes its results so that a restarted query neither loses nor repeats a batch:

* keyed state that must be merged (latest orders, current prices, daily counts) is a
  changelog: each micro-batch writes only its own changes under its batch id, and the
  changes are compacted every few batches, so a batch costs in proportion to itself and
  a replayed batch rewrites the same folder with the same rows;
* append-only outputs (validated rows, closed daily windows) go to per-batch folders
  or to Spark's exactly-once file sink.

Inside each micro-batch the merge uses the same batch operators as the batch jobs,
so hot products are reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.scalars import from_micros, to_micros
from pricewell.operators import audits
from pricewell.operators import features as feat
from pricewell.operators import model as mdl
from pricewell.operators import orders as ords
from pricewell.operators import pricing
from pricewell.plans.inputs import MAX_PRICE, MIN_PRICE
from pricewell.plans.reprice import price_rows
from pricewell.schemas import ORDER_SNAPSHOTS
from pricewell.session import job_dir
from pricewell.sources import snapshots, tables
from pricewell.streaming.changelog import BATCH, Changelog, last_writer_wins

ORDER_FILES = "order_snapshots.parquet"


def order_stream(spark: SparkSession, source_dir: str, file_glob: str | None = ORDER_FILES,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Order snapshot files landing in ``source_dir`` as a stream with the declared schema.

    If the table is a folder of part files there, the stream reads that folder.
    """
    reader = spark.readStream.schema(ORDER_SNAPSHOTS)
    if file_glob and snapshots.is_folder(spark, f"{source_dir.rstrip('/')}/{file_glob}"):
        source_dir = f"{source_dir.rstrip('/')}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


LATEST_SCHEMA = T.StructType([f for f in ORDER_SNAPSHOTS.fields if f.name in ords.ORDER_COLUMNS])


def _merge_latest(rows: DataFrame) -> DataFrame:
    return ords.latest_orders_all(rows.drop(BATCH))


def latest_log(spark: SparkSession, root: str, compact_every: int = 10) -> Changelog:
    """Latest orders per product (ties kept, unfiltered) as a changelog.

    A batch records only its own latest rows per product; merging keeps, per product,
    the rows at the greatest time, so a late row replaces a product's orders only if it
    is later and joins them if equal.
    """
    return Changelog(spark, root, LATEST_SCHEMA, _merge_latest, compact_every)


def usable_latest(state: DataFrame) -> DataFrame:
    return state.where(F.col("effect_time_left") >= 0).select(*ords.ORDER_COLUMNS)


def stream_latest_orders(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                         out_root: str | None = None, file_glob: str | None = ORDER_FILES,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 10) -> DataFrame:
    """Keep each product's latest orders current as order snapshots arrive."""
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_latest_orders", source_dir)
    log = latest_log(spark, f"{out_root}/state", compact_every)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(ords.latest_orders_all(batch.select(*ords.ORDER_COLUMNS)), batch_id)

    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
                        .foreachBatch(per_batch))
    return usable_latest(log.read())


PRICE_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()),
                             T.StructField("new_price", T.DoubleType())])


def stream_reprice_new_orders(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                              out_root: str | None = None, model_key: str = mdl.DEFAULT_KEY,
                              min_price: float = MIN_PRICE, max_price: float = MAX_PRICE,
                              file_glob: str | None = ORDER_FILES,
                              max_files_per_trigger: int | None = None,
                              compact_every: int = 10) -> DataFrame:
    """Reprice the products each arriving batch touches and merge their current prices.

    Each batch records its latest orders, reads the state of only the products it
    touches, reprices them with the rules of the unlimited repricing job and records
    their new prices (a NULL marks a product that no longer gets one). When the stream
    has caught up, the product table is written as a new snapshot in which only the
    current prices of priced products change.
    """
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_reprice", tables_dir, source_dir, model_key)
    latest = latest_log(spark, f"{out_root}/latest", compact_every)
    prices = Changelog(spark, f"{out_root}/prices", PRICE_SCHEMA, last_writer_wins(["product_id"]),
                       compact_every)
    products = tables.products(spark, tables_dir)
    promotions = tables.promotions(spark, tables_dir)
    model = mdl.load_model(tables.models(spark, tables_dir), model_key)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest.append(ords.latest_orders_all(batch.select(*ords.ORDER_COLUMNS)), batch_id)
        touched = batch.select("product_id").distinct()
        state = usable_latest(latest.read(upto=batch_id, keys=touched, key_cols=["product_id"]))
        rows = feat.features_latest(products, state, promotions, touched)
        fresh = pricing.one_price_per_product(price_rows(rows, model, min_price, max_price))
        prices.append(touched.join(fresh, "product_id", "left"), batch_id)

    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
                        .foreachBatch(per_batch))
    current = prices.read().where(F.col("new_price").isNotNull()).select("product_id", "new_price")
    done = snapshots.committed_versions(spark, prices.changes_root)
    if done:
        snapshots.write_snapshot(pricing.apply_price_updates(products, current).drop("applied"),
                                 f"{out_root}/products", done[-1])
    return current.select("product_id", F.col("new_price").alias("current_price"))


COUNT_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                             T.StructField("trade_date", T.DateType()),
                             T.StructField("pay_count", T.LongType())])


def stream_daily_order_counts(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                              out_root: str | None = None, file_glob: str | None = ORDER_FILES,
                              max_files_per_trigger: int | None = None,
                              compact_every: int = 10) -> DataFrame:
    """Maintain distinct paid orders per vendor and day, never dropping late rows.

    Repeats are removed by streaming deduplication on order_id (state kept in the
    checkpoint), each order is joined to its static catalogue row, and the running
    counts emitted in update mode are recorded in a changelog where the newest count of
    a (vendor, day) wins.
    """
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_daily_counts", tables_dir, source_dir)
    log = Changelog(spark, f"{out_root}/counts", COUNT_SCHEMA,
                    last_writer_wins(["user_id", "trade_date"]), compact_every)
    vendors = tables.products(spark, tables_dir).where(F.col("user_id").isNotNull()) \
        .select("product_id", "user_id")
    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    counts = (stream.where(F.col("order_time").isNotNull())
              .dropDuplicates(["order_id"])
              .join(vendors, "product_id", "inner")
              .groupBy("user_id", F.to_date("order_time").alias("trade_date"))
              .agg(F.count(F.lit(1)).alias("pay_count")))

    def per_batch(updated: DataFrame, batch_id: int) -> None:
        log.append(updated, batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{out_root}/checkpoint")
                        .foreachBatch(per_batch))
    return log.read()


def stream_daily_counts_watermarked(spark: SparkSession, tables_dir: str,
                                    source_dir: str | None = None, out_root: str | None = None,
                                    lateness: str = "2 days", file_glob: str | None = ORDER_FILES,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily paid orders per vendor, each day closed after a lateness allowance.

    Rows whose order time is older than the watermark (latest order time seen minus
    ``lateness``) are dropped; repeats are removed within the watermark. A day's count
    is written once, when the watermark passes the day's end, through the exactly-once
    file sink. Days still open when the stream stops are not yet in the output.
    """
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_daily_watermarked", tables_dir, source_dir, lateness)
    vendors = tables.products(spark, tables_dir).where(F.col("user_id").isNotNull()) \
        .select("product_id", "user_id")
    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    # Watermarks need a zoned timestamp: take the order time's wall clock as UTC, so day
    # windows align with its calendar dates whatever the session time zone.
    closed = (stream.where(F.col("order_time").isNotNull())
              .withColumn("event_time", F.timestamp_micros(to_micros("order_time")))
              .withColumn("trade_date", F.to_date("order_time"))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"])
              .join(vendors, "product_id", "inner")
              .groupBy(F.window("event_time", "1 day"), "user_id", "trade_date")
              .agg(F.count(F.lit(1)).alias("pay_count"))
              .select("user_id", "trade_date", "pay_count"))
    run_until_caught_up(closed.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{out_root}/days")
                        .option("checkpointLocation", f"{out_root}/checkpoint"))
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{out_root}/days")


def stream_validate_orders(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                           out_root: str | None = None, file_glob: str | None = ORDER_FILES,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving orders: clean rows to one table, rejected rows with a reason to another.

    Repeats are removed across batches by streaming deduplication on order_id. Each
    micro-batch writes its own version in both tables, and readers take one committed
    attempt per version, so a replayed batch never adds rows twice.
    """
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_validate_orders", source_dir)
    clean_root, quarantine_root = f"{out_root}/clean", f"{out_root}/quarantine"
    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates(["order_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = audits.validate_orders(batch)
        path = f"{snapshots.VERSION_PREFIX}{_version(batch_id)}"
        snapshots.write_table(audits.accepted_orders(checked), f"{clean_root}/{path}")
        snapshots.write_table(audits.rejected_orders(checked), f"{quarantine_root}/{path}")

    run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
                        .foreachBatch(per_batch))
    folders = [snapshots.version_folder(spark, clean_root, v)
               for v in snapshots.committed_versions(spark, clean_root)]
    schema = audits.accepted_orders(audits.validate_orders(
        spark.createDataFrame([], ORDER_SNAPSHOTS))).schema
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


ARRIVAL_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("product_id", "order_at", "arrived_at")])
CLOCK_SCHEMA = T.StructType([T.StructField("now", T.LongType())])
ALERT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("product_id", "order_at", "due_at")])
BEFORE_ALL = -2**62


def _newest_arrival(rows: DataFrame) -> DataFrame:
    """Each product's latest order and when it first arrived."""
    newest = F.max(F.struct("order_at", (-F.col("arrived_at")).alias("early"))).alias("newest")
    return (rows.groupBy("product_id").agg(newest)
            .select("product_id", "newest.order_at", (-F.col("newest.early")).alias("arrived_at")))


def _clock(rows: DataFrame) -> DataFrame:
    return rows.agg(F.coalesce(F.max("now"), F.lit(BEFORE_ALL)).alias("now"))


def stream_idle_product_alerts(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                               out_root: str | None = None, idle: dt.timedelta = dt.timedelta(days=30),
                               file_glob: str | None = ORDER_FILES, max_files_per_trigger: int | None = None,
                               compact_every: int = 10) -> DataFrame:
    """Alert when a product has had no new order for ``idle``, each time it happens.

    Arrival times are the clock, and files must land in their order. Every batch raises the
    alerts that fell due since the batch before, of products without a row in it too, and
    writes them under its batch id. Only each product's latest order is kept as state: an
    earlier one can't fall due any more. An alert due at the very last arrival is returned,
    but only written once the clock moves on, because more rows of that moment may follow.
    """
    source_dir = source_dir or tables_dir
    out_root = out_root or job_dir(spark, "stream_idle_products", source_dir, idle)
    latest = Changelog(spark, f"{out_root}/latest", ARRIVAL_SCHEMA, _newest_arrival, compact_every)
    clock = Changelog(spark, f"{out_root}/clock", CLOCK_SCHEMA, _clock, compact_every)
    alerts_root = f"{out_root}/alerts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("product_id", to_micros("order_time").alias("order_at"), to_micros("ingested_at").alias("arrived_at"))
        before = clock.read(upto=batch_id - 1)
        clock.append(before.union(arrived.select("arrived_at")).agg(F.max("now").alias("now")), batch_id)
        begin, end = before.first()["now"], clock.read(upto=batch_id).first()["now"]
        orders = arrived.where("order_at is not null")
        due = ords.idle_since(latest.read(upto=batch_id - 1).union(orders), idle, begin, end)
        snapshots.write_snapshot(due, alerts_root, _version(batch_id))
        latest.append(_newest_arrival(orders), batch_id)

    stream = order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
                        .foreachBatch(per_batch))
    now = clock.read().first()["now"]
    alerts = ords.idle_since(latest.read(), idle, now, now + 1)
    folders = [snapshots.version_folder(spark, alerts_root, v) for v in snapshots.committed_versions(spark, alerts_root)]
    if folders:
        alerts = alerts.union(spark.read.schema(ALERT_SCHEMA).parquet(*folders))
    return alerts.select("product_id", from_micros("order_at").alias("last_order_time"), from_micros("due_at").alias("alert_time"))
