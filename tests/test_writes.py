"""Write-back, snapshots, registry and file round trips keep rows whole and runs idempotent."""

import datetime as dt

from pricewell import schemas
from pricewell.operators import pricing
from pricewell.plans import reprice, train
from pricewell.sources import files, registry, snapshots, tables
from tests.helpers import tables_dir


def test_price_updates_never_insert_and_rerun_is_stable(spark, tmp_path):
    products = spark.createDataFrame([(1, 7, 10.0, 8.0, 11.0), (2, 7, 20.0, 16.0, None),
                                      (3, None, 30.0, 24.0, 31.0)], schemas.PRODUCTS)
    prices = spark.createDataFrame([(1, 12.0), (2, 19.0), (99, 5.0)], "product_id bigint, new_price double")
    root = str(tmp_path / "products")
    for _ in range(2):
        snapshots.write_snapshot(pricing.apply_price_updates(products, prices), root, "v1")
    out = {r["product_id"]: r for r in snapshots.read_snapshot(spark, root).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["current_price"] == 12.0 and out[1]["applied"]
    assert out[2]["current_price"] == 19.0
    assert out[3]["current_price"] == 31.0 and not out[3]["applied"]
    assert snapshots.committed_versions(spark, root) == ["v1"]


def test_reprice_job_writes_a_whole_snapshot(spark, tmp_path):
    d = tables_dir("sf0.001")
    out_root = str(tmp_path / "run")
    first = {r["product_id"]: r["new_price"] for r in
             reprice.reprice_recent_products(spark, d, out_root=out_root).collect()}
    again = {r["product_id"]: r["new_price"] for r in
             reprice.reprice_recent_products(spark, d, out_root=out_root).collect()}
    assert first == again and first
    written = snapshots.read_snapshot(spark, f"{out_root}/products", schema=schemas.PRODUCTS)
    source = tables.products(spark, d)
    assert written.count() == source.count()
    assert written.select("product_id").exceptAll(source.select("product_id")).count() == 0
    changed = {r["product_id"]: r["current_price"] for r in written.collect() if r["product_id"] in first}
    assert changed == first
    untouched = written.join(source.select("product_id"), "product_id").where(
        ~written.product_id.isin(list(first)))
    assert untouched.exceptAll(source.where(~source.product_id.isin(list(first)))).count() == 0


def test_registry_append_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "registry")
    models = tables.models(spark, tables_dir("sf0.001"))
    registry.seed(spark, root, models)
    registry.seed(spark, root, models)
    new = train.mdl.resolve_model(models, "0000")
    for _ in range(2):
        out = train.register_models(spark, root, new, "run-1")
    versions = {(r["model_key"], r["version"]): r["count"] for r in train.registry_versions(out).collect()}
    assert versions[("0000", 4)] == 1 and versions[("0000", 3)] == 2
    assert out.count() == models.count() + 1


def test_dated_csv_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 6), 1, 17, 0.5, 3, 0.2, 1.0, 0.3, 13.6, 0.0)],
                                 schemas.TRANSACTIONS)
    root = str(tmp_path / "export")
    files.write_dated_csv(rows, root, dt.date(2025, 10, 1))
    files.write_dated_csv(rows, root, dt.date(2025, 10, 2))
    files.write_dated_csv(rows, root, dt.date(2025, 10, 1))
    back = files.read_dated_csv(spark, root, schemas.TRANSACTIONS, dt.date(2025, 10, 1))
    assert back.drop("run_date").collect() == rows.collect()
    assert files.read_dated_csv(spark, root, schemas.TRANSACTIONS).count() == 2


def test_price_json_round_trip(spark, tmp_path):
    prices = spark.createDataFrame([(1, 12.0), (2, 19.5)], "product_id bigint, new_price double")
    path = files.write_price_json(prices, str(tmp_path / "json"))
    back = sorted(files.read_price_json(spark, path).collect())
    assert back == [(1, 12.0, "success"), (2, 19.5, "success")]


def test_training_csv_files_bind_by_position_and_reject_bad_lines(spark, tmp_path):
    # made-up training file: a header with other names, good lines, and malformed ones
    folder = tmp_path / "train_data" / "0000"
    folder.mkdir(parents=True)
    (folder / "gen_000_target_price_train.csv").write_text(
        '"A","B","C","D","E","F","G"\n'
        "17,0.09,0.21,1,0.11,13.6,16.49\n"
        '15, 0.09 ,"0.83",0.81,0.22,12,15.33\n'
        "15,0.09,nan,0.81,0.22,12,15.33\n"
        "15,0.09,0.83,0.81,0.22,12\n"
        "15,0.09,,0.81,0.22,12,15.33\n")
    rows, rejected = files.read_training_csv(spark, str(tmp_path / "train_data"))
    got = sorted(tuple(r)[1:] for r in rows.collect())
    assert got == [(15.0, 0.09, 0.83, 0.81, 0.22, 12.0, 15.33), (17.0, 0.09, 0.21, 1.0, 0.11, 13.6, 16.49)]
    assert rejected.count() == 3
