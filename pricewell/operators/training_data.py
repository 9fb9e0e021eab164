"""Labelled training data: CSV lines to typed rows, statistics, z-scores and batches.

Training files arrive as raw text lines ``(file_name, line_no, line)``. Parsing is
column expressions over those lines, so every file is parsed in parallel and every
line is accounted for: skipped (header or empty), loaded, or rejected with a reason.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import PLAIN_DECIMAL
from pricewell.schemas import LABEL, TRAINING_COLUMNS
from pricewell.session import shared_dir
from pricewell.sources.snapshots import materialize

# Path layout of training files: train_data/{model_key}/gen_{NNN}_target_price_{kind}.csv
PATH_KEY = r"^train_data/([^/]+)/"
PATH_KIND = r"_(clean|train|test)\.csv$"
PATH_BATCH = r"/gen_([0-9]+)_"

DEFAULT_FILL = {c: 0.0 for c in TRAINING_COLUMNS}


def file_parts(file_name: Column | str = "file_name") -> list[Column]:
    """model_key, kind and export batch parsed from a training file path."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return [F.regexp_extract(f, PATH_KEY, 1).alias("model_key"),
            F.regexp_extract(f, PATH_KIND, 1).alias("kind"),
            F.regexp_extract(f, PATH_BATCH, 1).alias("export_batch")]


def _is_empty(field: Column) -> Column:
    return field == F.lit("")


def classify_lines(lines: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Tag every line: status 'header', 'empty', 'loaded' or 'rejected', with a reason.

    A trailing carriage return is dropped. Data lines split on commas; each field is
    trimmed of spaces and of one pair of surrounding double quotes and must be a plain
    decimal number. With ``defaults``, a field that is empty after trimming takes its
    column's default instead of rejecting the line, and ``defaulted`` counts them.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    staged = lines.select("file_name", "line_no", "line", text.alias("_text"))
    fields = F.transform(F.split(F.col("_text"), ","),
                         lambda f: F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1"))
    staged = staged.withColumn("_fields", fields)
    n = len(TRAINING_COLUMNS)
    if defaults is not None:
        fill = F.array(*[F.lit(float(defaults[c])) for c in TRAINING_COLUMNS])
        values = F.transform("_fields", lambda f, i: F.when(_is_empty(f), fill[i])
                             .when(f.rlike(PLAIN_DECIMAL), f.try_cast("double")))
        defaulted = F.size(F.filter("_fields", _is_empty))
        empty_reason = F.lit(False)
    else:
        values = F.transform("_fields", lambda f: F.when(f.rlike(PLAIN_DECIMAL), f.try_cast("double")))
        defaulted = F.lit(0)
        empty_reason = F.exists("_fields", _is_empty)
    staged = staged.withColumn("_values", values).withColumn("defaulted", defaulted.cast("int"))
    status = (F.when(F.col("line_no") == 1, "header")
              .when(F.col("_text") == "", "empty")
              .when(F.size("_fields") != n, "rejected")
              .when(empty_reason, "rejected")
              .when(F.exists("_values", lambda v: v.isNull()), "rejected")
              .otherwise("loaded"))
    reason = (F.when(status != "rejected", F.lit(None).cast("string"))
              .when(F.size("_fields") != n, F.format_string("expected %d fields, found %d",
                                                             F.lit(n), F.size("_fields")))
              .when(empty_reason, "empty field")
              .otherwise("non-numeric field"))
    return (staged.withColumn("status", status).withColumn("reason", reason)
            .select("file_name", "line_no", "line", "status", "reason", "defaulted",
                    *[F.get(F.col("_values"), i).alias(c) for i, c in enumerate(TRAINING_COLUMNS)]))


def loaded_rows(classified: DataFrame, with_defaulted: bool = False) -> DataFrame:
    cols = ["file_name", "line_no", *TRAINING_COLUMNS] + (["defaulted"] if with_defaulted else [])
    return classified.where(F.col("status") == "loaded").select(*cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line",
                                                                  "reason")


def parse_training_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted data line, fields bound by position."""
    return loaded_rows(classify_lines(lines))


def with_file_parts(rows: DataFrame) -> DataFrame:
    return rows.select("*", *file_parts())




def file_accounting(classified: DataFrame) -> DataFrame:
    """Per file: all lines, loaded rows and rejected data lines."""
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
                 F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"))
            .select("file_name", *file_parts()[:2], "lines", "loaded", "rejected"))








def split_features_label(rows: DataFrame, label: str = LABEL,
                         features: list[str] | None = None) -> DataFrame:
    """The inputs as one ordered array and the label as its own column."""
    features = features or [c for c in TRAINING_COLUMNS if c != label]
    return rows.select("file_name", "line_no", F.array(*features).alias("features"),
                       F.col(label).alias("label"))


# ---- batch assignment -------------------------------------------------------------

def _positions(df: DataFrame, part_keys: list[str], order_cols: list, bucket: Column) -> DataFrame:
    """1-based position of each row in the total order (part_keys, bucket, order_cols).

    ``bucket`` must be monotone in the order within each part. Rows are counted per
    (part, bucket). That table is dealt out in order, so that running sums within its
    partitions, plus one total for each partition before, give every bucket's offset; a
    row_number within the bucket completes the position.
    Buckets are sized so that no window partition holds more than one bucket's rows.
    """
    keyed = df.withColumn("_bucket", bucket)
    keys = [*part_keys, "_bucket"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    spark = df.sparkSession
    counts = materialize(counts.repartitionByRange(*keys).withColumn("_task", F.spark_partition_id()),
                         f"{shared_dir(spark)}/pricewell/work/bucket-counts")
    totals = sorted(tuple(r) for r in counts.groupBy("_task").agg(F.sum("_cnt")).collect())
    before = dict(zip((t for t, _ in totals), accumulate((n for _, n in totals), initial=0)))
    base = F.create_map(*(F.lit(x).cast("long") for pair in before.items() for x in pair))[F.col("_task").cast("long")] if before else F.lit(0)
    running = Window.partitionBy("_task").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", base + F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    return (keyed.join(offsets.drop("_cnt", "_task"), keys, "inner")
            .withColumn("_pos", F.col("_offset") + F.row_number().over(within))
            .drop("_offset", "_bucket"))


def row_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random key that depends only on the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


BUCKET_ROWS = 500_000


def shuffle_batches(rows: DataFrame, seed: int = 42, epochs: int = 3, batch_size: int = 128,
                    bucket_bits: int | None = None) -> DataFrame:
    """Seeded shuffled mini-batches over several epochs, batches possibly spanning epochs.

    Each (row, epoch) gets a hash of (seed, epoch, row key); ordering by (epoch, hash)
    gives a shuffle that differs per epoch and ignores partitioning. Positions are
    computed with hash-prefix buckets (uniform, so balanced; by default about
    ``BUCKET_ROWS`` rows each), and
    ``batch_id = (position - 1) div batch_size`` over the concatenated epochs.
    """
    if bucket_bits is None:
        per_epoch = rows.count()
        bucket_bits = min(24, max(0, math.ceil(math.log2(max(per_epoch, 1) / BUCKET_ROWS))))
    expanded = rows.select("file_name", "line_no",
                           F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    keyed = expanded.withColumn("_h", row_hash(seed, "epoch", "file_name", "line_no"))
    bucket = F.shiftright(F.col("_h"), 64 - bucket_bits) if bucket_bits else F.lit(0)
    pos = _positions(keyed, ["epoch"], ["_h", "file_name", "line_no"], bucket)
    return pos.select("file_name", "line_no", F.col("epoch").cast("int").alias("epoch"),
                      F.floor((F.col("_pos") - 1) / batch_size).cast("bigint").alias("batch_id"))


def ordered_batches(rows: DataFrame, batch_size: int, lines_per_bucket: int = 100_000) -> DataFrame:
    """Fixed-size batches in (file_name, line_no) order; only the last may be short."""
    if not batch_size or batch_size <= 0:
        raise ValueError("batch_size is required and must be positive")
    bucket = F.floor(F.col("line_no") / lines_per_bucket)
    pos = _positions(rows.select("file_name", "line_no"), ["file_name"], ["line_no"], bucket)
    return pos.select("file_name", "line_no",
                      F.floor((F.col("_pos") - 1) / batch_size).cast("bigint").alias("batch_id"))

