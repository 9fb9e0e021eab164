import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from pricewell.operators import training
from pricewell.operators.estimator import PriceRegressor
from pricewell.schemas import FEATURES, LABEL


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(4)
    x = draw.uniform(size=(1500, 6)) * [40, 1, 1, 1, 1, 30] + [10, 0, 0, 0, 0, 5]
    price = x[:, 0] * (0.6 + 0.3 * x[:, 2]) + 4 * x[:, 3] - 3 * x[:, 4] + 0.1 * x[:, 5]
    return spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, price])], [*FEATURES, LABEL])


def test_trains_in_a_pipeline_and_prices_alike_after_loading(spark, rows, tmp_path):
    incomplete = rows.limit(3).withColumn("product_score", F.lit(None).cast("double"))
    doubled = SQLTransformer(statement="SELECT *, 2 * target_price AS wanted FROM __THIS__")
    regressor = PriceRegressor(labelCol="wanted", predictionCol="new_price", steps=1500, rounds=3)
    fitted = Pipeline(stages=[doubled, regressor]).fit(rows.union(incomplete))
    priced = fitted.transform(rows)
    error = priced.agg(F.avg(F.pow(F.col("new_price") - F.col("wanted"), 2)) / F.var_samp("wanted")).first()[0]
    assert error < 0.05
    fitted.write().overwrite().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    assert again.select("new_price").collect() == priced.select("new_price").collect()
    assert fitted.transform(incomplete).where("new_price is not null").count() == 0
    assert regressor.copy({regressor.steps: 7}).config() == training.TrainConfig(steps=7, rounds=3)


def test_partitions_do_not_change_the_model_and_a_flat_label_is_refused(rows):
    regressor = PriceRegressor(steps=40, rounds=2)
    few, many = (regressor.fit(rows.repartition(n)).getOrDefault("weights") for n in (1, 7))
    assert np.allclose(few, many, atol=1e-6)
    with pytest.raises(ValueError, match="must vary"):
        regressor.fit(rows.withColumn(LABEL, F.lit(3.0)))


def test_rounds_move_parameters_but_no_rows(rows, monkeypatch):
    plans, next_state = [], training.next_state

    def noted(*args):
        state = next_state(*args)
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        return state

    monkeypatch.setattr(training, "next_state", noted)
    PriceRegressor(steps=20, rounds=2).fit(rows)
    assert len(plans) == 2
    for plan in plans:
        rows_side = plan[plan.index("FlatMapCoGroupsInPandas"):plan.index("InMemoryTableScan")]
        assert "Exchange" not in rows_side
