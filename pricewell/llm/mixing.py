"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is the rate
its source needs to reach its share of the mixture. The count comes from inverting that
distribution at a number drawn from the document's hash, so no pass over the data is
needed to keep the draws independent and a rerun gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import free_name, written

BROADCAST_SOURCES = 10_000


def uniform(*keys: str | Column, seed: int) -> Column:
    """Column: a number in (0, 1) drawn from a hash of the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) + 0.5) / float(1 << 53)


def poisson_terms(rate: str | Column) -> Column:
    """Column: the probabilities of a Poisson distribution, from count ``first`` on.

    They cover 12 standard deviations each way; what lies beyond is under 1e-16. Each
    comes from its logarithm, so large means do not underflow.
    """
    rate = F.col(rate) if isinstance(rate, str) else rate
    width = 12 * F.sqrt(rate) + 20
    first = F.greatest(F.lit(0), F.floor(rate - width)).cast("long")

    def probability(k: Column) -> Column:
        shifted = k + 8.0  # from 8 on, Stirling's series is right to ten digits
        log_factorial = (shifted * F.log(shifted) - shifted + 0.5 * F.log(2 * math.pi * shifted)
                         + 1 / (12 * shifted) - 1 / (360 * F.pow(shifted, F.lit(3)))
                         + 1 / (1260 * F.pow(shifted, F.lit(5))))
        for i in range(1, 9):
            log_factorial -= F.log(k + float(i))
        return F.exp(k * F.log(rate) - rate - log_factorial)

    counts = F.sequence(first, F.ceil(rate + width).cast("long"))
    return F.struct(first.alias("first"), F.transform(counts, probability).alias("terms"))


def repetitions(poisson: Column, u: Column) -> Column:
    """Column: the smallest count at which the distribution's running sum reaches ``u``."""
    start = F.struct((u * 1.0).alias("left"), F.lit(0).cast("long").alias("n"))

    def step(at: Column, p: Column) -> Column:
        return F.when(at["left"] > p, F.struct((at["left"] - p).alias("left"), (at["n"] + 1).alias("n"))).otherwise(
            F.struct(F.lit(-1.0).alias("left"), at["n"].alias("n")))

    return poisson["first"] + F.aggregate(poisson["terms"], start, step, lambda at: at["n"])


def repetition_rates(docs: DataFrame, source: str = "source", weights: dict[str | None, float] | None = None,
                     total: int | None = None) -> DataFrame:
    """Documents, target share and mean repetitions (``rate``) of each source.

    ``weights`` need not add up to 1; sources it lacks get nothing. Without it, every
    source gets the same share. ``total`` is the size of the mixture in documents, that
    of ``docs`` by default. Documents without a source form a source of their own.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    weight = F.lit(1.0)
    if weights is not None:
        named = [F.lit(x) for name, w in weights.items() if name is not None for x in (name, float(w))]
        listed = F.create_map(*named)[F.col("source")] if named else F.lit(None)
        weight = F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(F.coalesce(listed, F.lit(0.0)))
    counts = written(counts.withColumn("weight", weight), "sources")
    weight_sum, documents = counts.agg(F.sum("weight"), F.sum("documents")).first()
    share = F.col("weight") / F.lit(weight_sum or 1.0)
    size = documents if total is None else total
    return counts.select("source", "documents", share.alias("share"),
                         (share * F.lit(size) / F.col("documents")).alias("rate"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, total: int | None = None,
        into: str = "copy", id_col: str = "doc_id", source: str = "source", text: str = "text",
        seed: int = 0) -> DataFrame:
    """The mixture: each document as often as drawn, in an order shuffled over the whole.

    Column ``into`` numbers a document's copies from 1. The draws depend on id, text and
    ``seed`` only, so rows that repeat both are drawn alike, and adding documents moves
    the draws of others only as far as the rates move. See ``repetition_rates`` for
    shares. NULL ids and texts are drawn like any others. A ``docs`` column already
    named ``into`` is replaced.
    """
    name, distribution = free_name(docs, "mixed_source"), free_name(docs, "poisson")
    rates = written(repetition_rates(docs, source, weights, total).where("rate > 0")
                    .select(F.col("source").alias(name), poisson_terms("rate").alias(distribution)), "poisson")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)  # beyond that, adaptive execution splits large sources
    u = uniform(id_col, text, seed=seed)
    order = free_name(docs, "place")
    return (docs.join(rates, docs[source].eqNullSafe(F.col(name)))
            .withColumn(distribution, repetitions(F.col(distribution), u)).where(F.col(distribution) > 0)
            .withColumn(into, F.explode(F.sequence(F.lit(1).cast("long"), distribution)))
            .withColumn(order, F.xxhash64(id_col, text, into, F.lit(seed + 1)))
            .repartition(F.col(order)).sortWithinPartitions(order)
            .select(*(c for c in docs.columns if c != into), into))
