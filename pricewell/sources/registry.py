"""The model registry: an append-only table of model versions.

The registry is a folder of committed batches, one per registering run
(``batch=<run_id>``). A run appends by writing its own batch; a run id already
committed is never written again, so a restarted run cannot register twice, and no
earlier row is ever rewritten or deleted. Readers see the union of committed batches,
one committed attempt each (an attempt interrupted before its commit is ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.schemas import MODELS
from pricewell.sources import snapshots

BATCH_PREFIX = "batch="


def batch_path(registry_root: str, run_id: str) -> str:
    return f"{registry_root.rstrip('/')}/{BATCH_PREFIX}{run_id}"


def committed_batches(spark: SparkSession, registry_root: str) -> list[str]:
    names = [n[len(BATCH_PREFIX):] for n in snapshots.list_children(spark, registry_root)
             if n.startswith(BATCH_PREFIX)]
    return sorted(b for b in names
                  if snapshots.latest_attempt(spark, batch_path(registry_root, b)) is not None)


def read_registry(spark: SparkSession, registry_root: str,
                  exclude_run: str | None = None) -> DataFrame:
    """All committed model rows (optionally without one run's batch)."""
    batches = [b for b in committed_batches(spark, registry_root) if b != exclude_run]
    if not batches:
        return spark.createDataFrame([], MODELS)
    paths = [snapshots.latest_attempt(spark, batch_path(registry_root, b)) for b in batches]
    return spark.read.schema(MODELS).parquet(*paths)


def append(spark: SparkSession, registry_root: str, rows: DataFrame, run_id: str) -> bool:
    """Append ``rows`` as run ``run_id``; returns False when that run was already registered."""
    path = batch_path(registry_root, run_id)
    if snapshots.latest_attempt(spark, path) is not None:
        return False
    snapshots.write_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in MODELS.fields]), path)
    return True


def seed(spark: SparkSession, registry_root: str, models: DataFrame) -> None:
    """Start a registry from an existing model table (once; later calls do nothing)."""
    append(spark, registry_root, models, "seed")


def next_versions(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """For each ``model_key`` in ``keys``: one above its highest version, or 1 if new."""
    highest = registry.groupBy("model_key").agg(F.max("version").alias("_v"))
    return (keys.select("model_key").distinct().join(highest, "model_key", "left")
            .select("model_key", (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("bigint")
                    .alias("version")))
