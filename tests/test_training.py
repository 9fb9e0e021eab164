"""The price network: gradients, optimizer step, scoring paths and distributed fitting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewell.operators import model as mdl
from pricewell.operators import training as trn
from pricewell.schemas import FEATURES


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    flat = trn.init_params(1, "k") + rng.normal(0, 0.05, trn.param_count())
    x, y = rng.normal(size=(16, 6)), rng.normal(size=16)
    _, g = trn.loss_and_grad(flat, x, y)
    eps = 1e-6
    for i in rng.choice(trn.param_count(), 25, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (trn.loss_and_grad(up, x, y)[0] - trn.loss_and_grad(down, x, y)[0]) / (2 * eps)
        assert abs(numeric - g[i]) < 1e-4 * max(1.0, abs(numeric))


def test_proximal_adagrad_step_by_hand():
    w, acc, g = np.array([0.5, -0.2, 0.0001]), np.array([0.1, 0.1, 0.1]), np.array([1.0, -2.0, 0.0])
    trn.proximal_adagrad_step(w, acc, g, lr=0.1, l1=0.001)
    assert np.allclose(acc, [1.1, 4.1, 0.1])
    eta = 0.1 / np.sqrt([1.1, 4.1, 0.1])
    v = np.array([0.5, -0.2, 0.0001]) - eta * np.array([1.0, -2.0, 0.0])
    assert np.allclose(w, np.sign(v) * np.maximum(np.abs(v) - eta * 0.001, 0))
    assert w[2] == 0.0  # shrunk to zero by the L1 step


def _model_from_flat(flat):
    layers = [(w.tolist(), b.tolist()) for w, b in trn.unpack(flat)]
    return mdl.PriceModel("k", 1, [1.0] * 6, [2.0, 2.0, 2.0, 2.0, 0.0, 2.0], 10.0, 3.0, layers)


def test_literal_and_keyed_scoring_agree_with_numpy(spark):
    flat = trn.init_params(7, "k") + 0.1
    model = _model_from_flat(flat)
    rows = [(1, 20.0, 0.2, 0.5, 0.7, 0.4, 16.0), (2, 3.0, 0.9, 0.9, 1.0, 0.1, 2.0),
            (3, 12.0, None, 0.3, 0.6, 0.8, 9.0), (4, 12.0, float("nan"), 0.3, 0.6, 0.8, 9.0)]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in FEATURES))
    lit = {r["id"]: r["prediction"] for r in mdl.score_with_model(df, model).collect()}
    reg = spark.createDataFrame([("k", model.feature_mean, model.feature_std, model.label_mean,
                                  model.label_std,
                                  [{"weights": w, "bias": b} for w, b in model.layers])],
                                "model_key string, feature_mean array<double>, feature_std array<double>, "
                                "label_mean double, label_std double, "
                                "layers array<struct<weights: array<array<double>>, bias: array<double>>>")
    vec = df.select("id", F.lit("k").alias("model_key"), F.array(*FEATURES).alias("features"))
    keyed = {r["id"]: r["prediction"] for r in mdl.score_keyed(vec, reg).collect()}
    x = np.array([r[1:] for r in rows[:2]])
    z = np.where(np.array(model.feature_std) == 0, 0.0,
                 (x - 1.0) / np.where(np.array(model.feature_std) == 0, 1, model.feature_std))
    expected = trn.forward(flat, z) * 3.0 + 10.0
    for i, e in zip([1, 2], expected):
        assert lit[i] == pytest.approx(e, rel=1e-12)
        assert keyed[i] == pytest.approx(lit[i], rel=1e-12)
    assert lit[3] is None and lit[4] is None and keyed[3] is None and keyed[4] is None


def _made_up_rows(n, key, seed):
    # Made-up training rows: a smooth function of the inputs plus a little noise.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = 0.8 * x[:, 0] + 0.3 * np.maximum(x[:, 1], 0) - 0.2 * x[:, 5] + rng.normal(0, 0.05, n)
    pdf = pd.DataFrame(x, columns=FEATURES)
    pdf["label"] = y
    pdf["model_key"] = key
    pdf["file_name"] = f"train_data/{key}/gen_000_target_price_train.csv"
    pdf["line_no"] = np.arange(2, n + 2)
    return pdf


def test_fit_learns_and_repeats_for_a_seed(spark, tmp_path):
    pdf = pd.concat([_made_up_rows(600, "a", 1), _made_up_rows(300, "b", 2)])
    rows = spark.createDataFrame(pdf)
    cfg = trn.TrainConfig(steps=600, rounds=3, shard_rows=250)  # key "a" spans 3 shards
    fitted = {r["model_key"]: r for r in trn.fit_networks(rows, str(tmp_path / "one"), cfg).collect()}
    again = {r["model_key"]: r for r in trn.fit_networks(rows, str(tmp_path / "two"), cfg).collect()}
    for key, part in pdf.groupby("model_key"):
        flat = np.array(fitted[key]["params"])
        pred = trn.forward(flat, part[FEATURES].to_numpy())
        mse = float(np.mean((pred - part["label"].to_numpy()) ** 2))
        assert mse < 0.2 * float(np.var(part["label"]))
        assert fitted[key]["params"] == again[key]["params"]
        assert fitted[key]["n_rows"] == len(part)


def test_a_round_holds_only_the_numbers_of_its_rows_in_order(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame(_made_up_rows(900, "a", 3)).repartition(5)
    cfg, held, next_state = trn.TrainConfig(steps=40, rounds=1), [], trn.next_state

    def noted(sharded, *args):
        held.append(sharded.agg(F.sum(F.length("numbers")), F.count("*")).first())
        return next_state(sharded, *args)

    monkeypatch.setattr(trn, "next_state", noted)
    whole = trn.fit_networks(rows, str(tmp_path / "whole"), cfg).first()
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 50)
    try:
        in_parts = trn.fit_networks(rows, str(tmp_path / "parts"), cfg).first()
    finally:
        spark.conf.set(batch, before)
    assert [h[0] for h in held] == [900 * 7 * 8] * 2 and held[0][1] == trn.MIN_SHARDS < held[1][1]
    assert in_parts.params == whole.params and whole.n_rows == 900
