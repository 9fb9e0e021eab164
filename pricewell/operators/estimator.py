"""The price network as a ``pyspark.ml`` estimator, to train and apply it within a pipeline.

    model = Pipeline(stages=[..., PriceRegressor(labelCol="target_price")]).fit(rows)
    model.write().save(path)
    PipelineModel.load(path).transform(new_rows)
"""

from __future__ import annotations

import uuid

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.scalars import nan_to_null
from pricewell.operators.model import PriceModel, score_with_model
from pricewell.operators.training import TrainConfig, fit_networks, params_to_layers
from pricewell.schemas import FEATURES, LABEL
from pricewell.session import shared_dir


def _param(name: str, doc: str, kind) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=kind)


class _Columns(HasInputCols, HasLabelCol, HasPredictionCol):
    """Columns that the estimator and its model share: six inputs, the label, the prediction."""

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCols=FEATURES, labelCol=LABEL, predictionCol="prediction")


class PriceRegressor(Estimator, _Columns, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the 6 -> 10 -> 10 -> 1 price network to a table of any size.

    Inputs and label are standardized with the statistics of the given rows; rows with a
    NULL or NaN in any of them are left out. The result does not depend on how the rows are
    partitioned. Training needs at least one complete row and a label that varies.
    """

    learningRate = _param("learningRate", "step size of the optimizer", TypeConverters.toFloat)
    l1 = _param("l1", "strength of the L1 shrinkage", TypeConverters.toFloat)
    batchSize = _param("batchSize", "rows per step", TypeConverters.toInt)
    steps = _param("steps", "steps in total", TypeConverters.toInt)
    rounds = _param("rounds", "how often the shards' parameters are averaged", TypeConverters.toInt)
    shardRows = _param("shardRows", "most rows that one task trains on", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol=None, predictionCol=None, seed=None, learningRate=None, l1=None,
                 batchSize=None, steps=None, rounds=None, shardRows=None) -> None:
        super().__init__()
        d = TrainConfig()
        self._setDefault(seed=d.seed, learningRate=d.learning_rate, l1=d.l1, batchSize=d.batch_size, steps=d.steps,
                         rounds=d.rounds, shardRows=d.shard_rows)
        self._set(**self._input_kwargs)

    def config(self) -> TrainConfig:
        get = self.getOrDefault
        return TrainConfig(learning_rate=get("learningRate"), l1=get("l1"), batch_size=get("batchSize"), steps=get("steps"),
                           rounds=get("rounds"), shard_rows=get("shardRows"), seed=get("seed"))

    def _fit(self, dataset: DataFrame) -> PriceRegressorModel:
        names = [*FEATURES, "label"]
        given = [*self.getInputCols(), self.getLabelCol()]
        rows = dataset.select(*(nan_to_null(F.col(c).cast("double")).alias(n) for c, n in zip(given, names, strict=True))).dropna()
        stats = rows.agg(*(F.avg(n).alias(f"mean_{n}") for n in names),
                         *(F.when(F.min(n) < F.max(n), F.stddev_samp(n)).alias(f"std_{n}") for n in names)).first()
        mean, std = ([stats[f"{kind}_{n}"] or 0.0 for n in names] for kind in ("mean", "std"))
        if not std[-1]:
            raise ValueError(f"{self.getLabelCol()} must vary over at least two complete rows")
        # equal rows may share a number: their order doesn't matter
        keyed = rows.select(F.lit("").alias("model_key"), F.lit("").alias("file_name"), F.xxhash64(*names).alias("line_no"),
                            *((F.col(n) - m) / s if s else F.lit(0.0) for n, m, s in zip(names, mean, std)))
        work = f"{shared_dir(dataset.sparkSession)}/pricewell/work/price-regressor-{uuid.uuid4().hex[:12]}"
        params = fit_networks(keyed.toDF("model_key", "file_name", "line_no", *names), work, self.config()).first()["params"]
        model = PriceRegressorModel(weights=list(params), inputMean=mean[:-1], inputStd=std[:-1], labelMean=mean[-1], labelStd=std[-1])
        return self._copyValues(model)


class PriceRegressorModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted price network. Adds the predicted price; NULL where an input is NULL or NaN."""

    weights = _param("weights", "all weights and biases, layer by layer", TypeConverters.toListFloat)
    inputMean = _param("inputMean", "mean of each input in training", TypeConverters.toListFloat)
    inputStd = _param("inputStd", "standard deviation of each input in training", TypeConverters.toListFloat)
    labelMean = _param("labelMean", "mean of the label in training", TypeConverters.toFloat)
    labelStd = _param("labelStd", "standard deviation of the label in training", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights=None, inputMean=None, inputStd=None, labelMean=None, labelStd=None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def network(self) -> PriceModel:
        get = self.getOrDefault
        layers = [(layer["weights"], layer["bias"]) for layer in params_to_layers(get("weights"))]
        return PriceModel("", 0, get("inputMean"), get("inputStd"), get("labelMean"), get("labelStd"), layers)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_with_model(dataset, self.network(), self.getInputCols(), self.getPredictionCol())
