"""Synthetic transactions from daily payment counts.

Each (vendor, day, count) row expands into ``count`` numbered rows. A single row can
carry a very large count, so the expansion is two-level: a count is first cut into
fixed-size chunks, the chunks are spread over the cluster, and only then is each
chunk exploded into rows. Random draws are hashes of (seed, row key, column), so the
output depends only on the seed and the input, never on partitioning or retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.scalars import clip_unit, cost_from_margin

CHUNK_ROWS = 100_000
_MANTISSA = (1 << 53) - 1
_TWO_53 = float(1 << 53)

TRANSACTION_COLUMNS = ["user_id", "trade_date", "seq", "initial_price", "inventory_rate",
                       "total_pay", "product_score", "shop_score", "active_time_left",
                       "product_cost", "target_price"]


def expand_counts(daily: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per payment: user_id, trade_date, seq (1..n) and total_pay = n.

    Repeated input rows count once; a count of 0 gives no rows.
    """
    rows = daily.dropDuplicates(["user_id", "trade_date", "pay_count"]).where(F.col("pay_count") > 0)
    n = F.col("pay_count")
    chunks = (rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                            F.floor((n - 1) / chunk_rows))))
              .repartition("user_id", "trade_date", "_chunk"))
    first = F.col("_chunk") * chunk_rows + 1
    last = F.least(n, (F.col("_chunk") + 1) * chunk_rows)
    return chunks.select("user_id", "trade_date",
                         F.explode(F.sequence(first, last)).alias("seq"),
                         n.alias("total_pay"))


def uniform(seed: int, salt: int, *key: str) -> Column:
    """A uniform draw on [0, 1) from the 53 low bits of a 64-bit row hash."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in key])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(_TWO_53)


def normal(seed: int, salt: int, mean: float, sd: float, *key: str) -> Column:
    """A normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = F.lit(1.0) - uniform(seed, salt, *key)  # in (0, 1], so the log is finite
    u2 = uniform(seed, salt + 1, *key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def synthesize_transactions(expanded: DataFrame, seed: int = 42, average_pay: float = 17.0,
                            price_sd: float = 5.0, shop_score_mean: float = 0.8,
                            shop_score_sd: float = 0.5, gross_margin: float = 0.2) -> DataFrame:
    """Reproducible synthetic attributes for each expanded payment row.

    initial_price: normal (average_pay, price_sd) truncated toward zero; shop_score:
    normal (shop_score_mean, shop_score_sd) clipped to [0, 1]; inventory_rate,
    product_score, active_time_left: uniform on [0, 1); product_cost from the margin;
    target_price 0.
    """
    key = ("user_id", "trade_date", "seq")
    price = normal(seed, 1, average_pay, price_sd, *key).cast("bigint")
    return expanded.select(
        "user_id", "trade_date", "seq",
        price.alias("initial_price"),
        uniform(seed, 3, *key).alias("inventory_rate"),
        "total_pay",
        uniform(seed, 4, *key).alias("product_score"),
        clip_unit(normal(seed, 5, shop_score_mean, shop_score_sd, *key)).alias("shop_score"),
        uniform(seed, 7, *key).alias("active_time_left"),
        cost_from_margin(price.cast("double"), gross_margin).alias("product_cost"),
        F.lit(0.0).alias("target_price"))


def union_runs(*runs: DataFrame) -> DataFrame:
    """Append generated runs by column name, keeping every row, tagged run = 1, 2, ..."""
    tagged = [r.withColumn("run", F.lit(i + 1)) for i, r in enumerate(runs)]
    out = tagged[0]
    for r in tagged[1:]:
        out = out.unionByName(r)
    return out.select("run", *TRANSACTION_COLUMNS)
