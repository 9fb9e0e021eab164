"""The corpus pipeline: from raw documents to a shuffled training mixture.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with
unchanged columns. ``run`` writes what a stage returns before the next one reads it, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm import decontamination, line_dedup, mixing, quality, simhash
from pricewell.llm.text import free_name, written
from pricewell.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive or unlike their language."""
    verdict = free_name(docs, "verdict")
    return quality.judge(docs, into=verdict).where(F.col(verdict)["kept"]).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left.

    ``n_chars``, where there is such a column, is counted anew for texts that changed.
    """
    repeats = free_name(docs, "repeats")
    cleaned = line_dedup.remove_repeated_lines(docs, into=repeats)
    changed = F.col(repeats)["lines"] > 0
    if "n_chars" in docs.columns:
        size = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cleaned.where(~changed | F.col("text").rlike(r"[^\x09-\x0D\x20]") | F.col("text").isNull()).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that all sources weigh the same, and shuffle them; adds ``copy``."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return the mixture."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
