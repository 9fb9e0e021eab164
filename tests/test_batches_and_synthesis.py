"""Laws of batch assignment and of synthetic transaction generation."""

import datetime as dt

from pyspark.sql import functions as F

from pricewell import schemas
from pricewell.operators import synthesis
from pricewell.operators import training_data as td


def _rows(spark, n_files=3, per_file=250):
    data = [(f"train_data/0000/gen_00{f}_target_price_train.csv", i)
            for f in range(n_files) for i in range(2, per_file + 2)]
    return spark.createDataFrame(data, "file_name string, line_no bigint")


def test_shuffle_batches_laws(spark):
    rows = _rows(spark)
    n = rows.count()
    out = td.shuffle_batches(rows, seed=42, epochs=3, batch_size=128, bucket_bits=4).toPandas()
    assert len(out) == 3 * n
    assert (out.groupby(["file_name", "line_no"]).size() == 3).all()
    sizes = out.groupby("batch_id").size().sort_index()
    assert (sizes.iloc[:-1] == 128).all() and sizes.iloc[-1] <= 128
    # batches run through epoch 1, then 2, then 3; some batch holds two epochs
    spans = out.groupby("batch_id")["epoch"].agg(["min", "max"]).sort_index()
    assert spans["min"].is_monotonic_increasing and (spans["max"] > spans["min"]).any()
    # the order differs between epochs and does not depend on partitioning
    e1 = out[out.epoch == 1].sort_values("batch_id")
    e2 = out[out.epoch == 2].sort_values("batch_id")
    assert list(e1.line_no[:50]) != list(e2.line_no[:50])
    again = td.shuffle_batches(rows.repartition(7), 42, 3, 128, bucket_bits=4).toPandas()
    key = ["file_name", "line_no", "epoch"]
    merged = out.merge(again, on=key)
    assert len(merged) == len(out) and (merged.batch_id_x == merged.batch_id_y).all()
    other = td.shuffle_batches(rows, seed=7, epochs=3, batch_size=128, bucket_bits=4).toPandas()
    assert not (out.merge(other, on=key).batch_id_x == out.merge(other, on=key).batch_id_y).all()


def test_ordered_batches_follow_input_order(spark):
    rows = _rows(spark, n_files=2, per_file=130)
    out = td.ordered_batches(rows.repartition(5), batch_size=100, lines_per_bucket=40).toPandas()
    out = out.sort_values(["file_name", "line_no"]).reset_index(drop=True)
    assert list(out.batch_id) == [i // 100 for i in range(len(out))]


def _daily(spark):
    rows = [(1, dt.date(2025, 1, 6), 5), (1, dt.date(2025, 1, 6), 5),   # exact repeat
            (1, dt.date(2025, 1, 7), 0), (2, dt.date(2025, 1, 6), 1),
            (3, dt.date(2025, 1, 8), 23)]
    return spark.createDataFrame(rows, schemas.DAILY_PAY_COUNTS)


def test_expand_counts_splits_large_counts_exactly(spark):
    whole = synthesis.expand_counts(_daily(spark)).toPandas()
    chunked = synthesis.expand_counts(_daily(spark), chunk_rows=4).toPandas()
    assert len(whole) == 5 + 1 + 23
    key = ["user_id", "trade_date", "seq"]
    assert whole.sort_values(key).reset_index(drop=True).equals(
        chunked.sort_values(key).reset_index(drop=True))
    big = whole[whole.user_id == 3]
    assert sorted(big.seq) == list(range(1, 24)) and (big.total_pay == 23).all()


def test_synthesis_is_reproducible_and_follows_its_laws(spark):
    many = spark.createDataFrame([(u, dt.date(2025, 2, d), 400) for u in range(1, 4) for d in range(1, 11)],
                                 schemas.DAILY_PAY_COUNTS)
    rows = synthesis.synthesize_transactions(synthesis.expand_counts(many))
    pdf = rows.toPandas()
    assert len(pdf) == 12000
    assert abs(pdf.initial_price.mean() - 16.5) < 0.3
    assert 0.30 <= (pdf.shop_score == 1.0).mean() <= 0.40
    assert (pdf.shop_score == 0.0).any() and pdf.shop_score.between(0, 1).all()
    for c in ["inventory_rate", "product_score", "active_time_left"]:
        assert ((pdf[c] >= 0) & (pdf[c] < 1)).all()
    assert (pdf.product_cost == pdf.initial_price * 0.8).all() and (pdf.target_price == 0).all()
    again = synthesis.synthesize_transactions(synthesis.expand_counts(many.repartition(5))).toPandas()
    key = ["user_id", "trade_date", "seq"]
    assert pdf.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    other = synthesis.synthesize_transactions(synthesis.expand_counts(many), seed=1).toPandas()
    assert not pdf.sort_values(key).initial_price.reset_index(drop=True).equals(
        other.sort_values(key).initial_price.reset_index(drop=True))


def test_union_runs_keeps_duplicates(spark):
    rows = synthesis.synthesize_transactions(synthesis.expand_counts(_daily(spark)))
    second = rows.select(*reversed(rows.columns))
    out = synthesis.union_runs(rows, second)
    assert out.count() == 2 * rows.count()
    assert out.groupBy("run").count().orderBy("run").select("count").collect() == \
        [(rows.count(),), (rows.count(),)]
    assert out.where(F.col("run") == 2).drop("run").exceptAll(rows).count() == 0
