"""Choosing the price network's training settings by cross-validation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import model as mdl
from pricewell.operators import training as trn
from pricewell.operators import training_data as td
from pricewell.plans import train
from pricewell.schemas import FEATURES, LABEL
from pricewell.session import job_dir
from pricewell.sources import snapshots

#: Learning rate and L1 strength of the settings tried, numbered from 1.
SETTINGS = [(0.1, 0.001), (0.1, 0.01), (0.01, 0.001), (0.01, 0.01)]
VALIDATION_SCHEMA = "setting long, learning_rate double, l1_strength double, validation_mse double"


def cross_validate(rows: DataFrame, settings: list[trn.TrainConfig], work: str, folds: int = 3) -> DataFrame:
    """Mean squared error of each setting (numbered from 1) on rows that its model was not trained on.

    ``rows`` are standardized, with file_name, line_no, the inputs and the ``label``. Every
    setting gets one network per fold, trained on the other folds; all are trained at once.
    Where there are fewer rows than folds there is no result.
    """
    place = td.ordered_batches(rows, 1).select("file_name", "line_no", (F.col("batch_id") % folds).cast("int").alias("fold"))
    filled = [F.coalesce(F.nanvl(c, F.lit(None)), F.lit(0.0)).alias(c) for c in FEATURES]
    dealt = snapshots.materialize(rows.select("file_name", "line_no", *filled, "label").join(place, ["file_name", "line_no"]), f"{work}/folds")
    if dealt.select("fold").distinct().count() < folds:
        return dealt.sparkSession.createDataFrame([], "setting int, validation_mse double")
    numbers = range(1, len(settings) + 1)
    tried = F.explode(F.array(*map(F.lit, numbers))).alias("setting")
    key = F.concat_ws("/", "setting", "left_out").alias("model_key")
    training = (dealt.select("*", tried).withColumn("left_out", F.explode(F.array(*map(F.lit, range(folds)))))
                .where("fold != left_out").select("*", key))
    by_key = {f"{n}/{fold}": cfg for n, cfg in zip(numbers, settings) for fold in range(folds)}
    fitted = trn.fit_networks(training, f"{work}/fit", settings[0], by_key)
    as_they_are = [F.array_repeat(F.lit(x), len(FEATURES)).alias(c) for c, x in (("feature_mean", 0.0), ("feature_std", 1.0))]
    models = fitted.select("model_key", *as_they_are, F.lit(0.0).alias("label_mean"), F.lit(1.0).alias("label_std"),
                           train.layers_column().alias("layers"))
    held_out = dealt.select(F.array(*FEATURES).alias("features"), "label", F.col("fold").alias("left_out"), tried)
    scored = mdl.score_keyed(held_out.select("features", "label", "setting", key), F.broadcast(models), "out", standardized=True)
    return scored.groupBy("setting").agg(F.avg(F.pow(F.col("out") - F.col("label"), 2)).alias("validation_mse"))


def tune_price_model(spark: SparkSession, tables_dir: str, model_key: str = mdl.DEFAULT_KEY, settings: list[tuple[float, float]] = SETTINGS,
                     cfg: trn.TrainConfig = trn.TrainConfig(), folds: int = 3, out_root: str | None = None,
                     registry_root: str | None = None) -> DataFrame:
    """Compare training settings by cross-validation, then train and register a model with the best.

    A restarted run takes up the comparison it has already made and registers nothing twice.
    """
    configs = [replace(cfg, learning_rate=rate, l1=l1) for rate, l1 in settings]
    run_id = train.training_run_id(spark, tables_dir, f"tune-{model_key}-{folds}", configs)
    out_root = out_root or job_dir(spark, "tuning", tables_dir, run_id)
    compared = f"{out_root}/validation/run={run_id}"
    if snapshots.latest_attempt(spark, compared) is None:
        rows = train.standardize_training(spark, tables_dir, model_key).where("kind = 'train'").withColumn("label", F.col(LABEL))
        errors = cross_validate(rows.where("label is not null"), configs, f"{out_root}/work/{run_id}", folds)
        named = spark.createDataFrame([(n, *s) for n, s in enumerate(settings, 1)], "setting int, learning_rate double, l1_strength double")
        snapshots.write_table(named.join(errors, "setting").select(F.col("setting").cast("long"), "learning_rate", "l1_strength", "validation_mse"),
                              compared)
    table = snapshots.read_table(spark, compared, schema=VALIDATION_SCHEMA)
    best = table.orderBy(F.nanvl("validation_mse", F.lit(float("inf"))), "setting").first()
    if best is None:
        return table.select("*", F.lit(None).cast("boolean").alias("chosen"), F.lit(None).cast("long").alias("version"),
                            F.lit(None).cast("double").alias("test_mse"))
    trained = train.train_price_model(spark, tables_dir, model_key, configs[best["setting"] - 1], out_root, registry_root).first()
    chosen = F.col("setting") == best["setting"]
    return table.select("*", chosen.alias("chosen"), F.lit(trained["version"]).cast("long").alias("version"),
                        F.when(chosen, F.lit(trained["test_mse"])).cast("double").alias("test_mse"))
