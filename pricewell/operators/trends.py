"""Trends over time: products in trade over any range of days, and shifts in a vendor's sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error under 1 %, in at most 16 KB a day.
SKETCH_BITS = 14


def product_sketches(orders: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One summary of the distinct products ordered on each day; summaries of a day can be combined."""
    return (orders.where(F.col("order_time").isNotNull()).groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.hll_sketch_agg("product_id", F.lit(bits)).alias("products")))


def trailing_products(sketches: DataFrame, days: int = 28) -> DataFrame:
    """About how many distinct products sold in the ``days`` days up to each date.

    Any number of summaries per day may be given, for example one for each load of orders.
    Dates run to the last one with an order; those without an order in range give no row.
    """
    last = sketches.agg(F.max("order_date").alias("last"))
    ends = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    return (sketches.select("products", ends.alias("end_date")).join(F.broadcast(last), F.col("end_date") <= F.col("last"))
            .groupBy("end_date").agg(F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products")))


def sales_shifts(daily_counts: DataFrame) -> DataFrame:
    """Each vendor's stored days, cut into periods of steady payment counts.

    A period costs the squared distance of its counts from their mean, plus a penalty that
    follows from how much neighbouring days differ anyway: 2 v ln(n), with v half their mean
    squared difference and n the number of days. The cuts have the least total cost. Of
    equal totals (within a billionth), fewer periods win, then earlier cuts.

    Missing days are skipped and repeated rows count once, so a task holds no more than one
    number for each day of a vendor.
    """
    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("trade_date")
        counts = days["pay_count"].to_numpy().astype(np.longdouble)
        n = len(counts)
        penalty = np.longdouble(np.mean(np.diff(counts) ** 2) * np.log(n) if n > 1 else 0)
        low = counts - counts.min()
        total, squares = (np.append(0, np.cumsum(x)) for x in (low, low * low))
        cost, periods, until = np.zeros(n + 1, np.longdouble), np.zeros(n + 1, int), np.zeros(n + 1, int)
        for i in range(n - 1, -1, -1):  # the best way to cut the days from i on
            size = np.arange(1, n - i + 1)
            spread = (size * (squares[i + 1:] - squares[i]) - (total[i + 1:] - total[i]) ** 2) / size
            all_costs = spread + penalty + cost[i + 1:]
            equal = np.flatnonzero(all_costs <= all_costs.min() * (1 + np.longdouble(1e-9)))
            best = i + 1 + equal[np.argmin(periods[i + 1 + equal])]
            cost[i], periods[i], until[i] = all_costs.min(), periods[best] + 1, best
        edges = [0]
        while edges[-1] < n:
            edges.append(until[edges[-1]])
        dates = days["trade_date"].tolist()
        return pd.DataFrame([(days["user_id"].iloc[0], dates[a], dates[b - 1], b - a, float(days["pay_count"].iloc[a:b].mean()))
                             for a, b in zip(edges, edges[1:])], columns=["user_id", "first_date", "last_date", "days", "mean_count"])

    return (daily_counts.select("user_id", "trade_date", "pay_count").distinct().groupBy("user_id")
            .applyInPandas(cut, "user_id long, first_date date, last_date date, days long, mean_count double"))
