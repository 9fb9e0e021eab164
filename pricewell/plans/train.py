"""Training-data and model jobs: parse, standardize, batch, train, evaluate, register.

Training files live in ``training_csv_lines`` as raw lines. Statistics come from a
key's ``clean`` files; the network is fit on its ``train`` rows and evaluated on its
``test`` rows, all in standardized units. A trained model is registered as the next
version of its key, together with the statistics that turn inputs into z-scores and
outputs back into prices.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators import model as mdl
from pricewell.operators import training as trn
from pricewell.operators import training_data as td
from pricewell.plans import reprice
from pricewell.schemas import FEATURES, LABEL, TRAINING_COLUMNS
from pricewell.session import job_dir
from pricewell.sources import registry, snapshots, tables

DEFAULT_KEY = mdl.DEFAULT_KEY


def classified_lines(spark: SparkSession, tables_dir: str,
                     defaults: dict[str, float] | None = None) -> DataFrame:
    return td.classify_lines(tables.training_csv_lines(spark, tables_dir), defaults)


def parsed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted training rows with model_key, kind and export batch from their paths."""
    return td.with_file_parts(td.loaded_rows(classified_lines(spark, tables_dir)))


def parse_training_csv(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed rows of every training file; rejected lines go to a quarantine table."""
    classified = classified_lines(spark, tables_dir)
    out_root = out_root or job_dir(spark, "parse_training_csv", tables_dir)
    snapshots.write_table(td.rejected_lines(classified), f"{out_root}/quarantine")
    return td.loaded_rows(classified)


def parse_csv_with_defaults(spark: SparkSession, tables_dir: str,
                            defaults: dict[str, float] | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Typed rows with empty fields filled by per-column defaults; the rest quarantined."""
    classified = classified_lines(spark, tables_dir, defaults or td.DEFAULT_FILL)
    out_root = out_root or job_dir(spark, "parse_csv_with_defaults", tables_dir)
    snapshots.write_table(td.rejected_lines(classified), f"{out_root}/quarantine")
    return td.loaded_rows(classified, with_defaulted=True)


def ingest_training_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load every training file into a typed table partitioned by key and kind.

    Rejected lines go to a quarantine table with their reason. Each run writes a new
    attempt of both tables, which readers take in place of the older one, so a rerun
    replaces the files' rows and never duplicates them. Returns the per-file line
    accounting.
    """
    out_root = out_root or job_dir(spark, "ingest_training_files", tables_dir)
    classified = classified_lines(spark, tables_dir)
    work = f"{out_root}/classified"
    classified = spark.read.parquet(snapshots.write_table(classified, work))
    parts = ["model_key", "kind"]
    snapshots.write_table(td.with_file_parts(td.loaded_rows(classified)), f"{out_root}/rows", parts)
    snapshots.write_table(td.with_file_parts(td.rejected_lines(classified)), f"{out_root}/quarantine",
                          parts)
    return td.file_accounting(classified)


def ingested_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The typed rows that the load job wrote last; keys such as 0000 stay text."""
    folder = snapshots.latest_attempt(spark, f"{out_root}/rows")
    if folder is None:
        raise FileNotFoundError(f"no training rows were loaded under {out_root}")
    stored = spark.read.parquet(folder)
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in ("model_key", "kind") else f.dataType)
                           for f in stored.schema])
    return spark.read.schema(schema).parquet(folder)


def split_features_label(spark: SparkSession, tables_dir: str, label: str = LABEL) -> DataFrame:
    """Parsed training rows as an ordered input vector and a label."""
    return td.split_features_label(td.loaded_rows(classified_lines(spark, tables_dir)), label)


# ---- statistics and standardization ------------------------------------------------

def key_stats(rows: DataFrame) -> DataFrame:
    """Per model_key: row count and each column's mean and sample deviation (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in TRAINING_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    return rows.groupBy("model_key").agg(*aggs)


def clean_stats(parsed: DataFrame) -> DataFrame:
    return key_stats(parsed.where(F.col("kind") == "clean"))


def training_column_stats(spark: SparkSession, tables_dir: str,
                          model_key: str = DEFAULT_KEY) -> DataFrame:
    """Mean and sample deviation of each training column over a key's clean files."""
    stats = clean_stats(parsed_rows(spark, tables_dir).where(F.col("model_key") == model_key))
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"))
        for c in TRAINING_COLUMNS])).alias("s")).select("s.*")


def standardize_by_key(rows: DataFrame, stats: DataFrame, few_keys: bool = False) -> DataFrame:
    """Z-score the seven columns with their key's statistics (NULL when a deviation is 0).

    With ``few_keys`` the caller knows the keys, so their one row each is broadcast and the
    rows stay where they are.
    """
    joined = rows.join(F.broadcast(stats) if few_keys else stats, "model_key", "inner")
    z = [F.when(F.col(f"{c}__sd") != 0,
                (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd")).alias(c)
         for c in TRAINING_COLUMNS]
    return joined.select("model_key", "file_name", "line_no", "kind", *z)


def standardized_rows(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Train and test rows of every key (or the given keys), standardized by clean stats."""
    if keys is not None:
        parsed = parsed.where(F.col("model_key").isin(*keys))
    usable = parsed.where(F.col("kind").isin("train", "test"))
    return standardize_by_key(usable, clean_stats(parsed), few_keys=keys is not None)


def standardize_training(spark: SparkSession, tables_dir: str,
                         model_key: str = DEFAULT_KEY) -> DataFrame:
    """A key's train and test rows z-scored with its clean files' statistics."""
    rows = standardized_rows(parsed_rows(spark, tables_dir), [model_key])
    return rows.select("file_name", "line_no", "kind", *TRAINING_COLUMNS)


def shuffle_batches(spark: SparkSession, tables_dir: str, seed: int = 42, epochs: int = 3,
                    batch_size: int = 128, model_key: str = DEFAULT_KEY) -> DataFrame:
    """Seeded shuffled mini-batches of a key's standardized train rows over epochs."""
    train = standardize_training(spark, tables_dir, model_key).where(F.col("kind") == "train")
    work = f"{job_dir(spark, 'shuffle_batches', tables_dir, model_key)}/train-rows"
    return td.shuffle_batches(snapshots.materialize(train.select("file_name", "line_no"), work),
                              seed, epochs, batch_size)


def ordered_batches(spark: SparkSession, tables_dir: str, batch_size: int = 100,
                    model_key: str = DEFAULT_KEY) -> DataFrame:
    """Fixed-size evaluation batches of a key's standardized test rows in file order."""
    test = standardize_training(spark, tables_dir, model_key).where(F.col("kind") == "test")
    return td.ordered_batches(test, batch_size)


# ---- models ------------------------------------------------------------------------

def current_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every model key, with its save time and test error."""
    return mdl.current_models(tables.models(spark, tables_dir)).select(
        "model_key", "version", "saved_at", "test_mse")


def layers_column(params: str = "params") -> F.Column:
    """Flat parameters as the registry's layers (weights[i][j] joins input i to unit j)."""
    layers, at = [], 1
    for a, b in zip(trn.LAYER_SIZES[:-1], trn.LAYER_SIZES[1:]):
        weights = F.array(*[F.slice(params, at + i * b, b) for i in range(a)])
        bias = F.slice(params, at + a * b, b)
        layers.append(F.struct(weights.alias("weights"), bias.alias("bias")))
        at += a * b + b
    return F.array(*layers)


def model_rows(fitted: DataFrame, stats: DataFrame, versions: DataFrame,
               saved_at: dt.datetime) -> DataFrame:
    """Registry rows for fitted networks (without test error)."""
    return (fitted.join(stats, "model_key").join(versions, "model_key")
            .select("model_key", "version",
                    F.lit(saved_at).cast("timestamp_ntz").alias("saved_at"),
                    F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"),
                    F.array(*[F.col(f"{c}__mean") for c in FEATURES]).alias("feature_mean"),
                    F.array(*[F.coalesce(F.col(f"{c}__sd"), F.lit(0.0)) for c in FEATURES])
                    .alias("feature_std"),
                    F.col(f"{LABEL}__mean").alias("label_mean"),
                    F.col(f"{LABEL}__sd").alias("label_std"),
                    layers_column().alias("layers")))


def keyed_test_error(raw_test: DataFrame, models: DataFrame) -> DataFrame:
    """Per key: test rows and mean squared error in standardized label units.

    ``raw_test`` has model_key (the key whose model serves the row), the raw inputs
    and the label; ``models`` has one model row per key.
    """
    feats = raw_test.select("model_key", F.array(*FEATURES).alias("features"),
                            F.col(LABEL).alias("_label"))
    scored = mdl.score_keyed(feats, models, "out", standardized=True)
    with_stats = scored.join(models.select("model_key", "label_mean", "label_std"), "model_key")
    z = (F.col("_label") - F.col("label_mean")) / F.col("label_std")
    return (with_stats.groupBy("model_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col("out") - z, 2)).alias("mse")))


def evaluate_model_mse(spark: SparkSession, tables_dir: str, model_key: str = DEFAULT_KEY) -> DataFrame:
    """Test error of a key's current model on that key's test files."""
    model = mdl.load_model(tables.models(spark, tables_dir), model_key)
    test = parsed_rows(spark, tables_dir).where(
        (F.col("model_key") == model_key) & (F.col("kind") == "test"))
    scored = mdl.standardized_output(test, model, FEATURES, "out")
    z = (F.col(LABEL) - F.lit(model.label_mean)) / F.lit(model.label_std)
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col("out") - z, 2)).alias("mse")) \
        .select(F.lit(model_key).alias("model_key"), F.lit(model.version).cast("bigint").alias("version"),
                "n_rows", "mse")


def evaluate_keyed_models(spark: SparkSession, tables_dir: str,
                          default_key: str = DEFAULT_KEY) -> DataFrame:
    """Each key's test error under its own model, or the default model if it has none."""
    test = parsed_rows(spark, tables_dir).where(F.col("kind") == "test")
    keys = test.select("model_key").distinct()
    wanted = keys.union(spark.createDataFrame([(default_key,)], "model_key string")).distinct()
    current = mdl.current_models(tables.models(spark, tables_dir).join(wanted, "model_key", "left_semi"))
    has_own = current.select(F.col("model_key").alias("_k"), F.lit(True).alias("_own"))
    used = (keys.join(has_own, keys.model_key == has_own._k, "left")
            .select("model_key", F.when(F.col("_own"), F.col("model_key"))
                    .otherwise(F.lit(default_key)).alias("model_used")))
    served = (test.join(used, "model_key")
              .select(F.col("model_used").alias("model_key"), F.col("model_key").alias("_test_key"),
                      *FEATURES, LABEL))
    feats = served.select("_test_key", "model_key", F.array(*FEATURES).alias("features"),
                          F.col(LABEL).alias("_label"))
    scored = mdl.score_keyed(feats, current, "out", standardized=True)
    z = (F.col("_label") - F.col("label_mean")) / F.col("label_std")
    stats = current.select("model_key", "label_mean", "label_std")
    return (scored.join(stats, "model_key")
            .groupBy(F.col("_test_key").alias("model_key"), F.col("model_key").alias("model_used"),
                     "version")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col("out") - z, 2)).alias("mse")))


# ---- training jobs -----------------------------------------------------------------

def train_models(spark: SparkSession, tables_dir: str, keys: list[str] | None,
                 cfg: trn.TrainConfig, run_id: str, out_root: str,
                 saved_at: dt.datetime | None = None, registry_root: str | None = None) -> DataFrame:
    """Train, evaluate and register one network per key; return the run summary.

    Rejected lines go to a quarantine table. The summary is written before the registry
    batch, and a run whose batch is already committed is not trained again, so a restart
    never registers twice. A model with a weight or error that is not finite (a label that
    never varies, say) is not registered; its ``version`` is NULL.
    """
    registry_root = registry_root or f"{out_root}/registry"
    summary_path = f"{out_root}/summary/run={run_id}"
    batch = registry.batch_path(registry_root, run_id)
    if (snapshots.latest_attempt(spark, batch) is not None
            and snapshots.latest_attempt(spark, summary_path) is not None):
        return snapshots.read_table(spark, summary_path)

    lines = classified_lines(spark, tables_dir)
    if keys is not None:
        lines = lines.where(F.regexp_extract("file_name", td.PATH_KEY, 1).isin(*keys))
    lines = snapshots.materialize(lines, f"{out_root}/work/{run_id}/lines")
    snapshots.write_table(td.rejected_lines(lines), f"{out_root}/quarantine")
    parsed = td.with_file_parts(td.loaded_rows(lines))

    stats = clean_stats(parsed)
    z = standardize_by_key(parsed.where(F.col("kind").isin("train", "test")), stats, few_keys=keys is not None)
    train = z.where(F.col("kind") == "train").withColumn("label", F.col(LABEL))
    fitted = trn.fit_networks(train, f"{out_root}/work/{run_id}/fit", cfg)
    counts = (parsed.groupBy("model_key")
              .agg(F.count(F.when(F.col("kind") == "train", 1)).alias("n_train"),
                   F.count(F.when(F.col("kind") == "test", 1)).alias("n_test")))
    existing = tables.models(spark, tables_dir).unionByName(
        registry.read_registry(spark, registry_root, exclude_run=run_id))
    saved_at = saved_at or dt.datetime.now().replace(microsecond=0)
    rows = snapshots.materialize(model_rows(fitted, stats, registry.next_versions(existing, fitted), saved_at),
                                 f"{out_root}/work/{run_id}/models")
    errors = keyed_test_error(parsed.where(F.col("kind") == "test"), rows)
    final = rows.join(errors.select("model_key", F.col("mse").alias("test_mse")), "model_key", "left")
    odd = F.exists("layers", lambda layer: F.exists(layer["bias"], _not_finite)
                   | F.exists(layer["weights"], lambda w: F.exists(w, _not_finite)))
    usable = ~odd & ~F.coalesce(_not_finite(F.col("test_mse")), F.lit(False))
    final = snapshots.materialize(final.withColumn("usable", usable), f"{out_root}/work/{run_id}/evaluated")
    summary = (final.join(counts, "model_key")
               .select("model_key", F.when(F.col("usable"), F.col("version")).alias("version"),
                       "n_train", "n_test", "test_mse"))
    written = snapshots.write_table(summary, summary_path)
    registry.append(spark, registry_root, final.where("usable").drop("usable"), run_id)
    return spark.read.parquet(written)


def _not_finite(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))


def training_run_id(spark: SparkSession, tables_dir: str, what: str,
                    cfg: trn.TrainConfig | list[trn.TrainConfig]) -> str:
    """Names a run by its settings and the training files' names, sizes and times.

    A restarted run thus finds its own work, and changed files make a new run.
    """
    files = snapshots.files_below(spark, tables.table_path(tables_dir, "training_csv_lines"))
    token = hashlib.sha1(repr((files, cfg)).encode()).hexdigest()[:12]
    return f"train-{what}-{token}"


def train_price_model(spark: SparkSession, tables_dir: str, model_key: str = DEFAULT_KEY,
                      cfg: trn.TrainConfig = trn.TrainConfig(), out_root: str | None = None,
                      registry_root: str | None = None) -> DataFrame:
    """The training job: fit a key's network, evaluate it and register a new version.

    With ``registry_root`` the model goes to that shared registry, from which repricing
    jobs given the same folder take it.
    """
    run_id = training_run_id(spark, tables_dir, model_key, cfg)
    out_root = out_root or job_dir(spark, "training", tables_dir, run_id)
    return train_models(spark, tables_dir, [model_key], cfg, run_id, out_root, registry_root=registry_root)


def train_keyed_price_models(spark: SparkSession, tables_dir: str,
                             cfg: trn.TrainConfig = trn.TrainConfig(), out_root: str | None = None,
                             registry_root: str | None = None) -> DataFrame:
    """Train and register one network per model key, each on its own key's files."""
    run_id = training_run_id(spark, tables_dir, "all", cfg)
    out_root = out_root or job_dir(spark, "training", tables_dir, run_id)
    return train_models(spark, tables_dir, None, cfg, run_id, out_root, registry_root=registry_root)


def retrain_and_reprice(spark: SparkSession, tables_dir: str, model_key: str = DEFAULT_KEY,
                        cfg: trn.TrainConfig = trn.TrainConfig(), out_root: str | None = None) -> DataFrame:
    """The full cycle: train and register a new version, then price the candidates with it."""
    run_id = training_run_id(spark, tables_dir, model_key, cfg)
    out_root = out_root or job_dir(spark, "retrain-and-reprice", tables_dir, run_id)
    registry_root = f"{out_root}/registry"
    trained = train_price_model(spark, tables_dir, model_key, cfg, out_root, registry_root)
    prices = reprice.reprice_recent_products(spark, tables_dir, model_key=model_key, out_root=out_root,
                                             registry_root=registry_root)
    version = F.lit(trained.first()["version"]).cast("bigint")
    return prices.select("product_id", version.alias("version"), "old_price", "new_price")


def model_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every key, with its price error on the key's present test rows.

    Stored errors are in each version's own units. Testing all versions on the same rows
    makes them comparable: a negative ``rmse_change`` says that retraining helped.
    """
    models = tables.models(spark, tables_dir).dropDuplicates(["model_key", "version"])
    named = models.withColumn("name", F.concat_ws("/", "version", "model_key"))
    test = parsed_rows(spark, tables_dir).where(F.col("kind") == "test")
    rows = (test.select("model_key", F.array(*FEATURES).alias("features"), F.col(LABEL).alias("_label"))
            .join(named.select("model_key", "name"), "model_key")
            .select(F.col("name").alias("model_key"), "features", "_label"))
    scored = mdl.score_keyed(rows, named.drop("model_key", "version").withColumnRenamed("name", "model_key"))
    errors = scored.groupBy(F.col("model_key").alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("_label"), 2))).alias("price_rmse"))
    earlier = F.lag("price_rmse").over(Window.partitionBy("model_key").orderBy("version"))
    return (named.join(errors, "name", "left")
            .select("model_key", "version", "saved_at", "test_mse", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    "price_rmse", (F.col("price_rmse") - earlier).alias("rmse_change")))


def register_models(spark: SparkSession, registry_root: str, new_rows: DataFrame,
                    run_id: str) -> DataFrame:
    """Append model rows as the next version of their exact key; return the registry.

    Versions are one above the highest registered version of each key (1 for a new
    key). Earlier rows are never rewritten; a run id already registered is skipped.
    """
    existing = registry.read_registry(spark, registry_root, exclude_run=run_id)
    versions = registry.next_versions(existing, new_rows)
    rows = new_rows.drop("version").join(versions, "model_key")
    registry.append(spark, registry_root, rows, run_id)
    return registry.read_registry(spark, registry_root)


def registry_versions(registry_rows: DataFrame) -> DataFrame:
    """Stored rows per (model_key, version)."""
    return registry_rows.groupBy("model_key", "version").agg(F.count(F.lit(1)).alias("count"))


def score_rows(models: DataFrame, rows: DataFrame, model_key: str = DEFAULT_KEY,
               id_col: str = "case") -> DataFrame:
    """Price literal feature rows with a key's current model."""
    model = mdl.load_model(models, model_key)
    return mdl.score_with_model(rows, model).select(id_col, "prediction")
