import math

from pricewell.operators.training import TrainConfig
from pricewell.plans import tune
from pricewell.schemas import FEATURES
from pricewell.sources import registry
from tests.helpers import tables_dir


def test_tuning_picks_the_lowest_error_and_registers_once(spark, tmp_path):
    out = str(tmp_path / "out")

    def run():
        return [r.asDict() for r in tune.tune_price_model(spark, tables_dir("sf0.01"), out_root=out).orderBy("setting").collect()]

    found = run()
    assert [(r["learning_rate"], r["l1_strength"]) for r in found] == tune.SETTINGS
    best = min(found, key=lambda r: (r["validation_mse"], r["setting"]))
    assert [r["chosen"] for r in found] == [r is best for r in found]
    assert best["validation_mse"] <= 0.10 and best["test_mse"] <= 0.10
    assert all(r["test_mse"] is None for r in found if r is not best)
    assert run() == found
    registered = registry.read_registry(spark, f"{out}/registry").select("version").collect()
    assert [r.version for r in registered] == [found[0]["version"]]


def test_cross_validation_tests_every_row_on_a_model_that_did_not_see_it(spark, tmp_path):
    rows = [("a" if n < 5 else "b", n, *[float(n == i) for i in range(6)], float(n)) for n in range(7)]
    data = spark.createDataFrame(rows, ["file_name", "line_no", *FEATURES, "label"])
    # a step so small that the models stay as they were initialized: about 0 beside these labels
    found = tune.cross_validate(data, [TrainConfig(learning_rate=1e-12, l1=0.0, steps=1, rounds=1)], str(tmp_path)).collect()
    assert len(found) == 1 and math.isclose(found[0].validation_mse, sum(n * n for n in range(7)) / 7, rel_tol=0.3)
    assert tune.cross_validate(data.limit(2), [TrainConfig()], str(tmp_path)).count() == 0
