"""Keyed stream state kept as an append-only changelog with periodic compaction.

Each micro-batch writes only its own changes, to a version named by its batch id; a
replayed batch writes a new attempt of that version and readers take one attempt per
version, so no change is counted twice; the cost of a batch is
proportional to the batch, not to the state. Every ``compact_every`` batches the
newest compaction and the changes after it are merged into a new compaction. A reader
merges the newest compaction with the (at most ``compact_every``) newer change folders,
optionally restricted to some keys first.

``merge`` turns any union of compactions and change rows into the current state, so it
must be idempotent: merge(merge(a) + b) == merge(a + b).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.sources import snapshots

BATCH = "_batch"


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


class Changelog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame], compact_every: int = 10):
        self.spark, self.root, self.merge, self.compact_every = spark, root.rstrip("/"), merge, compact_every
        self.schema = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])

    @property
    def changes_root(self) -> str:
        return f"{self.root}/changes"

    @property
    def compacted_root(self) -> str:
        return f"{self.root}/compacted"

    def _versions(self, root: str, after: int, upto: int | None) -> Iterator[int]:
        """Committed versions after one, newest first; older folders are not looked into."""
        names = snapshots.list_children(self.spark, root)
        ids = (int(n.removeprefix(snapshots.VERSION_PREFIX)) for n in names if n.startswith(snapshots.VERSION_PREFIX))
        for v in sorted((v for v in ids if v > after and (upto is None or v <= upto)), reverse=True):
            if snapshots.latest_attempt(self.spark, snapshots.version_path(root, _version(v))) is not None:
                yield v

    def _parts(self, upto: int | None) -> tuple[int | None, list[int]]:
        base = next(self._versions(self.compacted_root, -1, upto), None)
        return base, sorted(self._versions(self.changes_root, -1 if base is None else base, upto))

    def read(self, upto: int | None = None, keys: DataFrame | None = None,
             key_cols: list[str] | None = None) -> DataFrame:
        """Current state after batch ``upto`` (all batches by default)."""
        base, changes = self._parts(upto)
        paths = ([snapshots.version_folder(self.spark, self.compacted_root, _version(base))]
                 if base is not None else [])
        paths += [snapshots.version_folder(self.spark, self.changes_root, _version(v)) for v in changes]
        if not paths:
            return self.merge(self.spark.createDataFrame([], self.schema))
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if keys is not None:
            rows = rows.join(keys, key_cols, "left_semi")
        return self.merge(rows)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's changes; compact when the batch id calls for it."""
        cols = [f.name for f in self.schema.fields if f.name != BATCH]
        snapshots.write_snapshot(changes.select(*cols).withColumn(BATCH, F.lit(batch_id).cast("bigint")),
                                 self.changes_root, _version(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        merged = self.read(upto=batch_id)
        cols = [f.name for f in self.schema.fields]
        if BATCH not in merged.columns:
            merged = merged.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        snapshots.write_snapshot(merged.select(*cols), self.compacted_root, _version(batch_id))


def last_writer_wins(key_cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge keeping, per key, the row of the newest batch (map-side combined)."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in key_cols and c != BATCH]
        return (rows.groupBy(*key_cols).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_r"))
                .select(*key_cols, *[F.col(f"_r.{c}").alias(c) for c in rest]))
    return merge
