"""Training jobs end to end on small made-up training files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell import schemas
from pricewell.operators import training as trn
from pricewell.operators import training_data as td
from pricewell.plans import reprice, train
from pricewell.sources import registry, snapshots
from tests.helpers import tables_dir

CFG = trn.TrainConfig(steps=100)


def lines(key, kind, n, seed=0):
    r = np.random.default_rng(seed)
    rows = r.uniform(0.1, 1, (n, 6)).round(3)
    text = ["a,b,c,d,e,f,g", *(",".join(map(str, [*x, round(10 * x[0] + 5 * x[5], 3)])) for x in rows), "1,2,oops,4,5,6,7"]
    return [(f"train_data/{key}/gen_001_target_price_{kind}.csv", i + 1, t) for i, t in enumerate(text)]


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with training files for two keys, and the stored models."""
    rows = [x for key in ("0000", "7") for kind in ("clean", "train", "test") for x in lines(key, kind, 60)]
    for name, df in {"training_csv_lines": spark.createDataFrame(rows, schemas.TABLES["training_csv_lines"]),
                     "models": spark.read.parquet(f"{tables_dir('sf0.001')}/models.parquet")}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_training_counts_versions_and_quarantine(spark, tables, tmp_path):
    highest = spark.read.parquet(f"{tables}/models.parquet").where("model_key = '0000'").agg(F.max("version")).first()[0]
    shared = f"{tmp_path}/shared"
    first = train.train_price_model(spark, tables, cfg=CFG, out_root=f"{tmp_path}/out", registry_root=shared).first()
    assert (first.version, first.n_train, first.n_test) == (highest + 1, 60, 60) and first.test_mse < 5
    assert snapshots.read_table(spark, f"{tmp_path}/out/quarantine").count() == 3
    again = train.train_price_model(spark, tables, cfg=CFG, out_root=f"{tmp_path}/out", registry_root=shared).first()
    assert again == first and registry.read_registry(spark, shared).count() == 1
    more = spark.createDataFrame([(f.replace("001", "002"), i, t) for f, i, t in lines("0000", "train", 40, 1)],
                                 schemas.TABLES["training_csv_lines"])
    more.write.mode("append").parquet(f"{tables}/training_csv_lines.parquet")
    changed = train.train_price_model(spark, tables, cfg=CFG, out_root=f"{tmp_path}/out", registry_root=shared).first()
    assert (changed.version, changed.n_train) == (highest + 2, 100)


def test_keyed_training_registers_each_key(spark, tables, tmp_path):
    rows = train.train_keyed_price_models(spark, tables, CFG, f"{tmp_path}/out").collect()
    assert {r.model_key: (r.n_train, r.n_test) for r in rows} == {"0000": (60, 60), "7": (60, 60)}


def test_a_label_that_never_varies_gives_no_model(spark, tables, tmp_path):
    flat = [(f"train_data/9/gen_001_target_price_{kind}.csv", i, f"{i},1,1,1,1,{i},5") for kind in ("clean", "train", "test")
            for i in range(1, 9)]
    spark.createDataFrame(flat, schemas.TABLES["training_csv_lines"]).write.mode("append").parquet(f"{tables}/training_csv_lines.parquet")
    assert train.train_price_model(spark, tables, "9", CFG, f"{tmp_path}/out").first().version is None
    assert registry.read_registry(spark, f"{tmp_path}/out/registry").count() == 0


def test_a_model_does_not_depend_on_its_neighbours(spark, tmp_path):
    def rows(key, n):
        r = np.random.default_rng(n)
        return [(key, "f", i, *map(float, x), float(x[0])) for i, x in enumerate(r.normal(size=(n, 6)))]

    schema = "model_key string, file_name string, line_no long, " + ", ".join(f"{c} double" for c in schemas.FEATURES) + ", label double"
    cfg = trn.TrainConfig(steps=50, shard_rows=100)
    alone = trn.fit_networks(spark.createDataFrame(rows("a", 80), schema), f"{tmp_path}/1", cfg).first()
    both = trn.fit_networks(spark.createDataFrame(rows("a", 80) + rows("b", 900), schema), f"{tmp_path}/2", cfg)
    assert both.where("model_key = 'a'").first().params == alone.params


def test_default_buckets_follow_the_rows(spark):
    batches = td.shuffle_batches(spark.range(1000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no")), batch_size=100)
    assert {r["count"] for r in batches.groupBy("batch_id").count().collect()} == {100}
    written = [r.n for r in spark.read.parquet(snapshots.latest_attempt(
        spark, f"{spark.sparkContext.getCheckpointDir()}/pricewell/work/bucket-counts")).groupBy("epoch").agg(F.count("*").alias("n")).collect()]
    assert written == [1, 1, 1]


def test_repricing_uses_the_model_just_trained(spark, tmp_path):
    folder = tables_dir("sf0.001")
    stored = reprice.read_inputs(spark, folder).models.where("model_key = '0000'").agg(F.max("version")).first()[0]
    rows = train.retrain_and_reprice(spark, folder, cfg=CFG, out_root=f"{tmp_path}/out").collect()
    plain = reprice.reprice_recent_products(spark, folder, out_root=f"{tmp_path}/plain").collect()
    assert {r.version for r in rows} == {stored + 1}
    assert {r.product_id for r in rows} == {r.product_id for r in plain}
    assert {r.product_id: r.new_price for r in rows} != {r.product_id: r.new_price for r in plain}
    follow = reprice.reprice_recent_products(spark, folder, out_root=f"{tmp_path}/next", products_root=f"{tmp_path}/plain/products")
    assert {r.product_id: r.old_price for r in follow.collect()} == {r.product_id: r.new_price for r in plain}
    floor = reprice.reprice_with_cost_floor(spark, folder, out_root=f"{tmp_path}/floor").collect()
    cost = dict(reprice.read_inputs(spark, folder).products.select("product_id", "cost_price").collect())
    assert {r.product_id: r.new_price for r in floor} == {r.product_id: max(r.new_price, cost[r.product_id]) for r in plain}


def test_registry_history_compares_versions_on_the_same_rows(spark, tables):
    rows = train.model_registry_history(spark, tables).collect()
    own = sorted((r for r in rows if r.model_key == "0000"), key=lambda r: r.version)
    assert [r.n_rows for r in own] == [60] * len(own) and own[0].rmse_change is None
    assert own[1].rmse_change == pytest.approx(own[1].price_rmse - own[0].price_rmse)
    assert all(r.n_rows == 0 and r.price_rmse is None for r in rows if r.model_key not in ("0000", "7"))


def test_loaded_rows_keep_keys_as_text(spark, tables, tmp_path):
    train.ingest_training_files(spark, tables, f"{tmp_path}/out")
    assert {r.model_key for r in train.ingested_rows(spark, f"{tmp_path}/out").select("model_key").distinct().collect()} == {"0000", "7"}
