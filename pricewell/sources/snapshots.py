"""Versioned, write-once tables on any Hadoop-compatible file system.

A logical table path holds one sub-folder per write attempt (``attempt=<stamp>``),
each written once and never replaced or removed. An attempt becomes visible only when
Spark's job commit leaves its ``_SUCCESS`` marker, so a reader sees all of a write or
none of it; readers take the newest committed attempt. A rerun of a stopped or
finished job therefore writes a new attempt that supersedes the old one, without
deleting anything another run made. A table with versions (``version=<v>``) applies
the same rule inside each version folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
VERSION_PREFIX = "version="
ATTEMPT_PREFIX = "attempt="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write job into ``path`` has committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of a table's files, by name."""
    fs, p = _fs(spark, path)
    files = [s for s in (fs.listStatus(p) if fs.exists(p) else []) if s.isFile()]
    return sorted((str(s.getPath().getName()), int(s.getLen()), int(s.getModificationTime())) for s in files)


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest committed attempt under a logical table path, or None."""
    attempts = sorted(n for n in list_children(spark, path) if n.startswith(ATTEMPT_PREFIX))
    for name in reversed(attempts):
        full = f"{path.rstrip('/')}/{name}"
        if is_committed(spark, full):
            return full
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` once as a new attempt of the table at ``path``; return the attempt folder."""
    target = f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{_stamp()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` and read it back: computed once, lineage cut."""
    return df.sparkSession.read.parquet(write_table(df, path))


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read the newest committed attempt of the table at ``path``."""
    attempt = latest_attempt(spark, path)
    if attempt is None:
        raise FileNotFoundError(f"no committed write under {path}")
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(attempt)


def version_path(table_root: str, version: str) -> str:
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_snapshot(df: DataFrame, table_root: str, version: str) -> str:
    """Write ``df`` as (a new attempt of) one version of the table; return its folder."""
    return write_table(df, version_path(table_root, version))


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    names = [n[len(VERSION_PREFIX):] for n in list_children(spark, table_root)
             if n.startswith(VERSION_PREFIX)]
    return sorted(v for v in names if latest_attempt(spark, version_path(table_root, v)) is not None)


def version_folder(spark: SparkSession, table_root: str, version: str) -> str:
    attempt = latest_attempt(spark, version_path(table_root, version))
    if attempt is None:
        raise FileNotFoundError(f"version {version} of {table_root} is not committed")
    return attempt


def read_snapshot(spark: SparkSession, table_root: str, version: str | None = None,
                  schema=None) -> DataFrame:
    """Read one committed version, by default the one written last, whatever its name."""
    if version is None:
        versions = committed_versions(spark, table_root)
        if not versions:
            raise FileNotFoundError(f"no committed version under {table_root}")
        version = max(versions, key=lambda v: version_folder(spark, table_root, v).rpartition("/")[2])
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_folder(spark, table_root, version))
