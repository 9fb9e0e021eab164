"""The price model: registry lookups and scoring as native expressions.

A model is one registry row: standardizing statistics, three dense layers
(6 -> 10 -> 10 -> 1, ReLU after the first two) and the label statistics that turn
the network's standardized output back into a price.

Two scoring paths, both JVM-side with no Python UDF:

* :func:`score_with_model` inlines one model's weights as literals, one projection
  per layer, so whole-stage code generation sees plain arithmetic.
* :func:`score_keyed` joins each row to its own model row and evaluates the layers
  with array higher-order functions, so any number of models can serve one table.

Both start every unit's sum from its bias and add the inputs in order, so they agree
exactly with each other and with a SQL rendering of the same arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.schemas import FEATURES

DEFAULT_KEY = "0000"

MODEL_COLUMNS = ["model_key", "version", "saved_at", "feature_names", "feature_mean",
                 "feature_std", "label_mean", "label_std", "layers", "test_mse"]


def current_models(models: DataFrame) -> DataFrame:
    """The highest version of every model key, keys compared as exact text.

    A (key, version) stored twice is one version: its copies are identical, so
    ``max_by`` may pick either. The aggregate is map-side combined per key.
    """
    rest = [c for c in MODEL_COLUMNS if c != "model_key"]
    return (models.groupBy("model_key")
            .agg(F.max_by(F.struct(*rest), F.col("version")).alias("m"))
            .select("model_key", *[F.col(f"m.{c}").alias(c) for c in rest]))


def resolve_model(models: DataFrame, model_key: str = DEFAULT_KEY) -> DataFrame:
    """The current model row of one exact key (filter first, then aggregate)."""
    return current_models(models.where(F.col("model_key") == F.lit(model_key)))


@dataclass(frozen=True)
class PriceModel:
    """One model's parameters on the driver: 191 weights, so always small."""

    model_key: str
    version: int
    feature_mean: list
    feature_std: list
    label_mean: float
    label_std: float
    layers: list  # [(weights[i][j], bias[j]), ...]

    @classmethod
    def from_row(cls, row) -> "PriceModel":
        layers = [([list(w) for w in layer["weights"]], list(layer["bias"]))
                  for layer in row["layers"]]
        return cls(row["model_key"], int(row["version"]), list(row["feature_mean"]),
                   list(row["feature_std"]), float(row["label_mean"]), float(row["label_std"]),
                   layers)


def load_model(models: DataFrame, model_key: str = DEFAULT_KEY) -> PriceModel:
    """Fetch one key's current model to the driver (one bounded row)."""
    rows = resolve_model(models, model_key).take(1)
    if not rows:
        raise LookupError(f"no model registered under key {model_key!r}")
    return PriceModel.from_row(rows[0])


def _any_missing(cols: list[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull() | F.isnan(c)
    return cond


def standardized_output(df: DataFrame, model: PriceModel, inputs: list[str],
                        out_col: str = "out") -> DataFrame:
    """Add the network's standardized output for the six ``inputs`` columns.

    Inputs are z-scored with the model's statistics (0 where a deviation is 0), then
    each layer is one projection whose units are ``max(0, bias + sum(x_i * w_ij))``,
    the last layer without the ReLU. A NULL or NaN input gives a NULL output.
    """
    keep = [c for c in df.columns]
    missing = _any_missing([F.col(c) for c in inputs])
    z = []
    for i, c in enumerate(inputs):
        std = model.feature_std[i]
        z.append(F.lit(0.0) if std == 0 else (F.col(c) - F.lit(model.feature_mean[i])) / F.lit(std))
    stage = df.select(*keep, missing.alias("_missing"), *[v.alias(f"_h0_{i}") for i, v in enumerate(z)])
    width = len(inputs)
    last = len(model.layers) - 1
    for depth, (weights, bias) in enumerate(model.layers):
        units = []
        for j in range(len(bias)):
            acc = F.lit(float(bias[j]))
            for i in range(width):
                acc = acc + F.col(f"_h{depth}_{i}") * F.lit(float(weights[i][j]))
            units.append(acc if depth == last else F.greatest(F.lit(0.0), acc))
        stage = stage.select(*keep, "_missing",
                             *[u.alias(f"_h{depth + 1}_{j}") for j, u in enumerate(units)])
        width = len(bias)
    return stage.select(*keep, F.when(~F.col("_missing"), F.col(f"_h{last + 1}_0")).alias(out_col))


def score_with_model(df: DataFrame, model: PriceModel, inputs: list[str] | None = None,
                     out_col: str = "prediction") -> DataFrame:
    """Add a price prediction: the standardized output times label_std plus label_mean."""
    inputs = inputs or FEATURES
    scored = standardized_output(df, model, inputs, "_out")
    price = F.col("_out") * F.lit(model.label_std) + F.lit(model.label_mean)
    return scored.withColumn(out_col, price).drop("_out")


# Array form of the same network, evaluated per row against the row's own model.
_Z_EXPR = ("transform(features, (x, i) -> CASE WHEN feature_std[i] = 0 THEN 0D "
           "ELSE (x - feature_mean[i]) / feature_std[i] END)")


def _layer_expr(inp: str, layer: int, relu: bool) -> str:
    unit = (f"aggregate(sequence(0, size({inp}) - 1), layers[{layer}].bias[j], "
            f"(acc, i) -> acc + {inp}[i] * layers[{layer}].weights[i][j])")
    if relu:
        unit = f"greatest(0D, {unit})"
    return f"transform(sequence(0, size(layers[{layer}].bias) - 1), j -> {unit})"


def score_keyed(df: DataFrame, models: DataFrame, out_col: str = "prediction",
                standardized: bool = False) -> DataFrame:
    """Score each row of ``df`` (with a ``features`` array and a ``model_key``) by its key's model.

    ``models`` holds one model row per key (see :func:`current_models`); rows whose key
    has no model get a NULL prediction. The model's ``version`` is added. With
    ``standardized`` the network's output is returned before conversion to a price.
    """
    model_cols = ["feature_mean", "feature_std", "label_mean", "label_std", "layers"]
    if "version" in models.columns:
        model_cols.append("version")
    keep = [*df.columns, *model_cols[5:]]
    joined = df.join(models.select("model_key", *model_cols), "model_key", "left")
    missing = F.exists("features", lambda x: x.isNull() | F.isnan(x))
    staged = (joined
              .withColumn("_h0", F.expr(_Z_EXPR))
              .withColumn("_h1", F.expr(_layer_expr("_h0", 0, True)))
              .withColumn("_h2", F.expr(_layer_expr("_h1", 1, True)))
              .withColumn("_h3", F.expr(_layer_expr("_h2", 2, False))))
    out = F.col("_h3")[0]
    value = out if standardized else out * F.col("label_std") + F.col("label_mean")
    return staged.select(*keep, F.when(~missing & F.col("layers").isNotNull(), value).alias(out_col))
