"""The nearest stored point of every query point, in a few dimensions.

Space is cut into boxes that each hold about as many stored points. A query is compared with
its own box first. That bounds the distance, so only boxes nearer than the best point found
so far need a second look, and the result is exact. Points come in groups that aren't
compared with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.sources.snapshots import materialize

SAMPLED_POINTS = 10_000  # per group, from which the boxes are cut
POINTS_PER_BOX = 40      # of the sampled ones
QUERIES_PER_TASK = 100_000


def boxes(points: np.ndarray, most: int = POINTS_PER_BOX) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes (lower ends included, upper ends not) that cover all space and hold some points each."""
    done, open_boxes = [], [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while open_boxes:
        inside, low, high = open_boxes.pop()
        spread = np.ptp(inside, axis=0)
        axis = int(spread.argmax())
        if len(inside) <= most or spread[axis] == 0:
            done.append((low, high))
            continue
        values = inside[:, axis]
        cut = np.median(values)
        if not (values < cut).any():
            cut = values[values > cut].min()
        for part, side in ((values < cut, 1), (values >= cut, 0)):
            ends = [low.copy(), high.copy()]
            ends[side][axis] = cut
            open_boxes.append((inside[part], *ends))
    return done


def _cut_space(points: DataFrame, axes: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Boxes of every group, from a bounded sample of its points."""
    sizes = points.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64(*axes), F.lit(1_000_000)) / 1_000_000
    some = points.join(F.broadcast(sizes), "group").where(share * F.col("n") <= SAMPLED_POINTS).select("group", *axes).toPandas()
    return {int(g): tuple(map(np.array, zip(*boxes(p[axes].to_numpy(float))))) for g, p in some.groupby("group")}


def _compare(queries: DataFrame, points: DataFrame, axes: list[str]) -> DataFrame:
    """The nearest point in the same box for every query, with the squared distance ``gap``."""
    busy = queries.groupBy("group", "box").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).cast("int").alias("parts"))
    asked = (queries.join(F.broadcast(busy), ["group", "box"]).withColumn("part", F.pmod(F.xxhash64(*axes), "parts").cast("int"))
             .select("group", "box", "part", *axes))
    stored = (points.join(F.broadcast(busy), ["group", "box"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("group", "box", "part", "point_id", *axes))

    def nearest(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        found = q[["group", *axes]].iloc[:len(q) if len(p) else 0].copy()
        wanted, given, ids = found[axes].to_numpy(float), p[axes].to_numpy(float), p["point_id"].to_numpy()
        at, gaps = np.zeros(len(found), int), np.zeros(len(found))
        step = max(1, 2_000_000 // max(1, len(p)))
        for i in range(0, len(found), step):
            apart = sum((wanted[i:i + step, k, None] - given[None, :, k]) ** 2 for k in range(len(axes)))
            at[i:i + step], gaps[i:i + step] = apart.argmin(axis=1), apart.min(axis=1)
        return found.assign(point_id=ids[at] if len(found) else ids[:0], gap=gaps)

    schema = f"group int, {', '.join(f'{a} double' for a in axes)}, point_id long, gap double"
    keys = ["group", "box", "part"]
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(nearest, schema)


def nearest_points(queries: DataFrame, points: DataFrame, axes: list[str], work: str) -> DataFrame:
    """Each different query's nearest point: group, the query's place on the ``axes``, point_id and squared distance ``gap``.

    ``points`` has point_id, an int ``group`` and the axes, ``queries`` the latter two; no
    value may be NULL or NaN. Of points in one place only one is kept. Queries of a group
    without points have no result.
    """
    place = ["group", *axes]
    points = materialize(points.groupBy(*place).agg(F.min("point_id").alias("point_id")), f"{work}/points")
    space = _cut_space(points, axes)

    def own(group: pd.Series, *columns: pd.Series) -> pd.Series:
        at, out = np.column_stack(columns), np.full(len(group), -1)
        for g in set(group) & space.keys():
            rows = np.flatnonzero(group == g)
            for start in range(0, len(rows), 1000):
                some = rows[start:start + 1000]
                low, high = space[g]
                out[some] = ((at[some, None] >= low) & (at[some, None] < high)).all(axis=2).argmax(axis=1)
        return pd.Series(out)

    def nearer(group: pd.Series, box: pd.Series, gap: pd.Series, *columns: pd.Series) -> pd.Series:
        out = []
        for g, own_box, best, at in zip(group, box, gap, np.column_stack(columns)):
            low, high = space[g]
            apart = np.maximum(np.maximum(low - at, at - high), 0.0)
            close = np.flatnonzero((apart ** 2).sum(axis=1) < best)
            out.append(close[close != own_box].tolist())
        return pd.Series(out, dtype=object)

    own_box = F.pandas_udf(own, "int")(*place).alias("box")
    located = materialize(points.select("*", own_box), f"{work}/boxed")
    asked = queries.select(*place).distinct().select("*", own_box).where("box >= 0")
    first = materialize(_compare(asked, located, axes), f"{work}/own-box")
    again = first.select("*", own_box).select(*place, F.explode(F.pandas_udf(nearer, "array<int>")("group", "box", "gap", *axes)).alias("box"))
    best = F.min(F.struct("gap", "point_id")).alias("best")
    return (first.union(_compare(materialize(again, f"{work}/other-boxes"), located, axes))
            .groupBy(*place).agg(best).select(*place, "best.point_id", "best.gap"))
