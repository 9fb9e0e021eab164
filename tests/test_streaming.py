"""Streaming jobs over a landing folder fed in several files, late rows and repeats included."""

import datetime as dt

from pyspark.sql.types import LongType, StructField, StructType

from pricewell import schemas
from pricewell.operators import audits
from pricewell.operators import orders as ords
from pricewell.sources import snapshots
from pricewell.streaming import jobs
from pricewell.streaming.changelog import Changelog, last_writer_wins
from tests.helpers import same_rows, spark_rows, tables_dir

T = dt.datetime
T_SCHEMA = StructType([StructField("k", LongType()), StructField("v", LongType())])


def _row(o, p, t, left, vendor="4.5", ingested=None):
    return (o, p, t, 0.5, 4.0, vendor, left, ingested or t or T(2025, 1, 1))


BATCHES = [
    [_row(1, 10, T(2025, 3, 1), 0.5), _row(2, 20, T(2025, 3, 2), 0.4)],
    [_row(3, 10, T(2025, 3, 4), 0.3), _row(1, 10, T(2025, 3, 1), 0.5),       # repeat of order 1
     _row(4, 20, T(2025, 3, 2), 0.1, vendor="N/A")],                         # joins 20's tie
    [_row(5, 10, T(2025, 2, 1), 0.9, ingested=T(2025, 3, 9)),                # late and older
     _row(6, 30, None, 0.2), _row(3, 10, T(2025, 3, 4), 0.3)],
]


def _landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, schemas.ORDER_SNAPSHOTS).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder


def _all(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], schemas.ORDER_SNAPSHOTS)


def test_stream_latest_orders_matches_batch_and_restarts_cleanly(spark, tmp_path):
    folder = _landing(spark, tmp_path)
    out_root = str(tmp_path / "out")
    kwargs = dict(source_dir=folder, out_root=out_root, file_glob=None, max_files_per_trigger=1,
                  compact_every=2)
    got = jobs.stream_latest_orders(spark, tables_dir("sf0.001"), **kwargs)
    want = ords.latest_order_snapshot(_all(spark))
    cols = want.columns
    ok, why = same_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert ok, why
    assert sorted(r["order_id"] for r in got.collect()) == [2, 3, 4]
    again = jobs.stream_latest_orders(spark, tables_dir("sf0.001"), **kwargs)
    assert sorted(r["order_id"] for r in again.collect()) == [2, 3, 4]


def test_stream_validate_orders_writes_each_order_once(spark, tmp_path):
    folder = _landing(spark, tmp_path)
    kwargs = dict(source_dir=folder, out_root=str(tmp_path / "v"), file_glob=None,
                  max_files_per_trigger=1)
    clean = jobs.stream_validate_orders(spark, tables_dir("sf0.001"), **kwargs)
    want = audits.accepted_orders(audits.validate_orders(_all(spark)))
    ok, why = same_rows(spark_rows(clean, want.columns), spark_rows(want, want.columns))
    assert ok, why
    assert jobs.stream_validate_orders(spark, tables_dir("sf0.001"), **kwargs).count() == clean.count()


def test_stream_daily_counts_count_repeats_once(spark, tmp_path):
    folder = _landing(spark, tmp_path)
    # made-up catalogue for the made-up orders: products 10 and 20 of vendors 1 and 2
    catalogue = str(tmp_path / "tables")
    products = spark.createDataFrame([(10, 1, 5.0, 4.0, 5.0), (20, 2, 6.0, 5.0, 6.0)], schemas.PRODUCTS)
    products.write.parquet(f"{catalogue}/products.parquet")
    got = jobs.stream_daily_order_counts(spark, catalogue, source_dir=folder,
                                         out_root=str(tmp_path / "c"), file_glob=None,
                                         max_files_per_trigger=1)
    want = audits.daily_pay_counts_from_orders(_all(spark), products)
    ok, why = same_rows(spark_rows(got, want.columns), spark_rows(want, want.columns))
    assert ok, why
    counts = {(r["user_id"], r["trade_date"]): r["pay_count"] for r in got.collect()}
    assert counts == {(1, dt.date(2025, 3, 1)): 1, (1, dt.date(2025, 3, 4)): 1,
                      (1, dt.date(2025, 2, 1)): 1, (2, dt.date(2025, 3, 2)): 2}


def test_watermarked_counts_close_days_and_match_exact_counts(spark, tmp_path):
    # made-up orders over five days, the last row arriving more than two days late
    catalogue = str(tmp_path / "tables")
    spark.createDataFrame([(10, 1, 5.0, 4.0, 5.0)], schemas.PRODUCTS) \
        .write.parquet(f"{catalogue}/products.parquet")
    folder = str(tmp_path / "landing")
    days = [[_row(i * 10 + j, 10, T(2025, 3, i + 1, 12, j), 0.5) for j in range(i + 1)] for i in range(5)]
    days.append([_row(999, 10, T(2025, 3, 1, 18), 0.5, ingested=T(2025, 3, 9))])
    for rows in days:
        spark.createDataFrame(rows, schemas.ORDER_SNAPSHOTS).coalesce(1).write.mode("append").parquet(folder)
    got = jobs.stream_daily_counts_watermarked(spark, catalogue, source_dir=folder,
                                               out_root=str(tmp_path / "w"), file_glob=None,
                                               max_files_per_trigger=1)
    counts = {r["trade_date"]: r["pay_count"] for r in got.collect()}
    # days closed by the watermark keep their on-time counts; the late row is dropped
    assert counts[dt.date(2025, 3, 1)] == 1 and counts[dt.date(2025, 3, 2)] == 2
    assert all(counts[d] == d.day for d in counts)


def test_stream_reprice_matches_batch_repricing(spark, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pricewell.plans import reprice
    from pricewell.sources import tables

    d = tables_dir("sf0.001")
    # the small table split into five files in arrival order, to arrive as five batches
    orders = tables.order_snapshots(spark, d)
    ranked = orders.withColumn("_part", F.ntile(5).over(Window.orderBy("ingested_at", "order_id")))
    folder = str(tmp_path / "landing")
    for part in range(1, 6):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.mode("append").parquet(folder)
    got = jobs.stream_reprice_new_orders(spark, d, source_dir=folder, out_root=str(tmp_path / "r"),
                                         file_glob=None, max_files_per_trigger=1, compact_every=2)
    want = reprice.reprice_all_products(spark, d, out_root=str(tmp_path / "batch"))
    got_map = {r["product_id"]: r["current_price"] for r in got.collect()}
    want_map = {r["product_id"]: r["new_price"] for r in want.collect()}
    assert got_map == want_map and got_map


def test_every_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    folder = tmp_path / "tables"
    for name in ("order_snapshots", "products", "promotions", "models"):
        table = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for i, job in enumerate((jobs.stream_latest_orders, jobs.stream_reprice_new_orders, jobs.stream_daily_order_counts,
                             jobs.stream_daily_counts_watermarked, jobs.stream_validate_orders)):
        parts = job(spark, str(folder), out_root=str(tmp_path / f"folder{i}"))
        single = job(spark, tables_dir("sf0.001"), out_root=str(tmp_path / f"file{i}"))
        ok, why = same_rows(spark_rows(parts, parts.columns), spark_rows(single, parts.columns))
        assert ok and parts.count(), (job.__name__, why)


def test_folders_looked_into_do_not_grow_with_past_batches(spark, tmp_path, monkeypatch):
    log = Changelog(spark, str(tmp_path), T_SCHEMA, last_writer_wins(["k"]), compact_every=3)
    looked = []
    latest = snapshots.latest_attempt
    monkeypatch.setattr(snapshots, "latest_attempt", lambda s, p: looked.append(p) or latest(s, p))
    counts = []
    for batch in range(9):
        log.append(spark.createDataFrame([(batch % 2, batch)], T_SCHEMA), batch)
        if batch % 3 == 2:
            looked.clear()
            assert dict(log.read().collect()) == {batch % 2: batch, 1 - batch % 2: batch - 1}
            counts.append(len(looked))
    assert counts == [counts[0]] * 3
