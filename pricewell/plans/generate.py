"""The generation job: daily payment counts -> synthetic transactions -> dated CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricewell.operators import synthesis
from pricewell.schemas import TRANSACTIONS
from pricewell.session import job_dir
from pricewell.sources import files, tables

SEED = 42
AVERAGE_PAY = 17.0
RUN_DATE = dt.date(2025, 10, 1)


def expand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered row per payment of every vendor-day count."""
    return synthesis.expand_counts(tables.daily_pay_counts(spark, tables_dir))


def synthesize_transactions(spark: SparkSession, tables_dir: str, seed: int = SEED,
                            average_pay: float = AVERAGE_PAY) -> DataFrame:
    """Reproducible synthetic transaction attributes for every payment row."""
    return synthesis.synthesize_transactions(expand_counts(spark, tables_dir), seed, average_pay)


def write_transactions(transactions: DataFrame, root: str, run_date: dt.date = RUN_DATE) -> str:
    return files.write_dated_csv(transactions.select(*synthesis.TRANSACTION_COLUMNS), root, run_date)


def generate_transactions(spark: SparkSession, tables_dir: str, seed: int = SEED,
                          average_pay: float = AVERAGE_PAY, run_date: dt.date = RUN_DATE,
                          out_root: str | None = None) -> DataFrame:
    """Expand daily counts into synthetic transactions and write them as dated CSV.

    The counts are read with a declared schema; the output replaces only the folder of
    ``run_date``, so the same seed and input rewrite identical rows. Returns the rows
    read back from the written folder.
    """
    out_root = out_root or job_dir(spark, "transactions", tables_dir, seed, average_pay)
    write_transactions(synthesize_transactions(spark, tables_dir, seed, average_pay), out_root, run_date)
    return (files.read_dated_csv(spark, out_root, TRANSACTIONS, run_date)
            .select(*synthesis.TRANSACTION_COLUMNS))


def dated_csv_export(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE,
                     out_root: str | None = None) -> DataFrame:
    """Generated transactions written under their run-date folder and read back with it."""
    out_root = out_root or job_dir(spark, "dated_export", tables_dir)
    write_transactions(synthesize_transactions(spark, tables_dir), out_root, run_date)
    return files.read_dated_csv(spark, out_root, TRANSACTIONS, run_date)
