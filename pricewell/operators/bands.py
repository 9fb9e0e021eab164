"""The price band in force for each product over time, and at each order.

A product can have many overlapping promotions and most of all orders, so neither is
handled a product at a time: time is cut into cells, and only what crosses a cell's edge
is put together again.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import bound_to_band, from_micros, nan_to_null, to_micros
from pricewell.operators.promotions import DAY_MICROS

NO_CAP, NO_FLOOR = float("inf"), float("-inf")


def _sweep():
    """A function that sweeps over the promotions that start or end within a cell.

    Heaps hold the lowest prices of the promotions running so far; those that have ended
    are dropped once they come up. Neighbouring stretches with equal bands are one.
    """
    def sweep(edge: pd.Series, until: pd.Series, cap: pd.Series, floor: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for begin, end, highest, lowest, promotions in zip(edge, until, cap, floor, parts, strict=True):
            waiting = sorted((p["start"], p["end"], p["highest"], p["lowest"]) for p in promotions)
            moments = {m for p in waiting for m in p[:2]}
            caps, floors, bands, at = [], [], [], 0
            if highest == highest:  # not NaN: some promotion runs throughout the cell
                moments |= {begin, end}
                caps, floors = [(highest, end)], [(lowest, end)]
            moments = sorted(moments)
            for now, then in zip(moments, moments[1:]):
                while at < len(waiting) and waiting[at][0] <= now:
                    heapq.heappush(caps, (waiting[at][2], waiting[at][1]))
                    heapq.heappush(floors, (waiting[at][3], waiting[at][1]))
                    at += 1
                for heap in (caps, floors):
                    while heap and heap[0][1] <= now:
                        heapq.heappop(heap)
                if not caps:
                    continue
                band = (caps[0][0], floors[0][0])
                if bands and bands[-1][1] == now and bands[-1][2:] == band:
                    bands[-1] = (bands[-1][0], then, *band)
                else:
                    bands.append((now, then, *band))
            out.append([dict(zip(("start", "end", "highest", "lowest"), b)) for b in bands])
        return pd.Series(out, dtype=object)

    return sweep


def effective_price_bands(promotions: DataFrame, cell_days: int = 7) -> DataFrame:
    """The one band in force for each product, as periods that don't overlap.

    While promotions of a product run, the lowest of their highest prices caps its price.
    The lowest of their lowest prices bounds it below, unless one of them sets none. Both
    ends of a period belong to it. Promotions without a start or an end, or that end
    before they start, never run; NaN prices count as missing. Without a running promotion
    there is no row; with promotions that set no bounds there is one with NULL prices.

    Promotions that run throughout a cell of ``cell_days`` are reduced to one row before
    the shuffle; only those that start or end in it are swept one by one.
    """
    width = cell_days * DAY_MICROS
    runs = promotions.where(F.col("effect_time") <= F.col("expire_time")).select(
        "product_id", to_micros("effect_time").alias("start"), (to_micros("expire_time") + 1).alias("end"),
        F.coalesce(nan_to_null("highest_price"), F.lit(NO_CAP)).alias("highest"),
        F.coalesce(nan_to_null("lowest_price"), F.lit(NO_FLOOR)).alias("lowest"))
    cell, last = F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width)
    edge, until = F.col("cell") * width, (F.col("cell") + 1) * width
    parts = (runs.withColumn("cell", F.explode(F.sequence(cell, last)))
             .withColumn("start", F.greatest("start", edge)).withColumn("end", F.least("end", until)))
    throughout = (F.col("start") == edge) & (F.col("end") == until)
    nan = F.lit(float("nan"))
    cells = parts.groupBy("product_id", "cell").agg(
        F.coalesce(F.min(F.when(throughout, F.col("highest"))), nan).alias("cap"),
        F.coalesce(F.min(F.when(throughout, F.col("lowest"))), nan).alias("floor"),
        F.collect_list(F.when(~throughout, F.struct("start", "end", "highest", "lowest"))).alias("parts"))
    sweep = F.pandas_udf(_sweep(), "array<struct<start: long, end: long, highest: double, lowest: double>>")
    bands = cells.select("product_id", "cell", F.explode(sweep(edge, until, "cap", "floor", "parts")).alias("b")).select(
        "product_id", "cell", "b.*")

    # only bands at a cell's edge can go on in the next cell: few per product, however many promotions it has
    inside = F.when((F.col("start") > edge) & (F.col("end") < until), F.col("cell"))
    before = Window.partitionBy("product_id", "inside").orderBy("start")
    goes_on = ((F.lag("end").over(before) == F.col("start")) & (F.lag("highest").over(before) == F.col("highest"))
               & (F.lag("lowest").over(before) == F.col("lowest")))
    joined = (bands.withColumn("inside", inside).withColumn("new", F.when(goes_on, 0).otherwise(1))
              .withColumn("period", F.sum("new").over(before))
              .groupBy("product_id", "inside", "period", "highest", "lowest")
              .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return joined.select("product_id", from_micros("start").alias("valid_from"), from_micros(F.col("end") - 1).alias("valid_to"),
                         F.when(F.col("highest") != NO_CAP, F.col("highest")).alias("highest_price"),
                         F.when(F.col("lowest") != NO_FLOOR, F.col("lowest")).alias("lowest_price"))


def order_price_bands(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Every distinct order with the band in force when it was placed, if any.

    Orders and bands of a product are merged in order of time, a day at a time: the last
    band that began is in force unless it has ended. Nothing is paired, and a product with
    many orders is spread over its days.
    """
    placed = orders.select("order_id", "product_id", "order_time").distinct()
    band = F.struct("valid_from", "valid_to", "highest_price", "lowest_price")
    no_band = F.lit(None).cast(bands.select(band.alias("b")).schema["b"].dataType)
    day = F.to_date(F.col("order_time"))
    began = (bands.select("product_id", band.alias("band"), F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))).alias("day"))
             .select("product_id", "day", F.greatest(F.col("band.valid_from"), F.col("day").cast("timestamp_ntz")).alias("at"),
                     F.lit(None).cast("long").alias("order_id"), "band"))
    timed = placed.where("order_time is not null").select("product_id", day.alias("day"), F.col("order_time").alias("at"),
                                                          "order_id", no_band.alias("band"))
    so_far = (Window.partitionBy("product_id", "day").orderBy("at", F.col("order_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    merged = (began.union(timed).withColumn("band", F.last("band", ignorenulls=True).over(so_far)).where("order_id is not null")
              .withColumn("band", F.when(F.col("band.valid_to") >= F.col("at"), F.col("band"))))
    untimed = placed.where("order_time is null").select("order_id", "product_id", "order_time", no_band.alias("band"))
    return (merged.select("order_id", "product_id", F.col("at").alias("order_time"), "band").union(untimed)
            .select("order_id", "product_id", "order_time", F.col("band.valid_from").alias("band_from"),
                    "band.highest_price", "band.lowest_price"))


def price_moments(prices: DataFrame, bands: DataFrame, now: dt.datetime) -> DataFrame:
    """Every moment from ``now`` on at which a product's price may change, with its price from then on.

    ``prices`` has each product's ``unbounded`` price. A band that begins when another
    ends takes its place.
    """
    start = to_micros(F.lit(now).cast("timestamp_ntz"))
    free = bound_to_band("unbounded", F.lit(None), F.lit(None))
    ahead = bands.where(F.col("valid_to") >= F.lit(now).cast("timestamp_ntz")).join(prices, "product_id")
    begins = ahead.select("product_id", F.greatest(to_micros("valid_from"), start).alias("at"), F.lit(1).alias("banded"),
                          bound_to_band("unbounded", "highest_price", "lowest_price").alias("price"))
    ends = ahead.select("product_id", to_micros("valid_to") + 1, F.lit(0), free)
    first = prices.select("product_id", start, F.lit(0), free)
    return begins.union(ends).union(first).groupBy("product_id", "at").agg(F.max_by("price", "banded").alias("price"))


def steady_prices(moments: DataFrame, cell_days: int = 28) -> DataFrame:
    """Each product's longest periods with one price, without gaps; the last has no end.

    Moments are compared with their neighbours within a cell of time. Only one row per cell
    tells the next what went before, so a product with many promotions is spread out.
    """
    cells = moments.withColumn("cell", F.floor(F.col("at") / (cell_days * DAY_MICROS)))
    inside = Window.partitionBy("product_id", "cell").orderBy("at")
    across = Window.partitionBy("product_id").orderBy("cell")
    earlier = (cells.groupBy("product_id", "cell").agg(F.max_by("price", "at").alias("last"))
               .select("product_id", "cell", F.lag("last").over(across).alias("earlier")))
    before = F.coalesce(F.lag("price").over(inside), F.col("earlier"))
    changes = (cells.join(earlier, ["product_id", "cell"]).withColumn("before", before)
               .where("before is null or before != price").select("product_id", "cell", "at", "price"))
    later = (changes.groupBy("product_id", "cell").agg(F.min("at").alias("first"))
             .select("product_id", "cell", F.lead("first").over(across).alias("later")))
    until = F.coalesce(F.lead("at").over(inside), F.col("later"))
    return (changes.join(later, ["product_id", "cell"]).withColumn("until", until)
            .select("product_id", from_micros("at").alias("valid_from"), from_micros(F.col("until") - 1).alias("valid_to"), "price"))
