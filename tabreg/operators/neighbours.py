"""Exact nearest neighbours on a plane, searched tile by tile.

Places are cut into tiles of about equal numbers of reference points, along a Z-order curve. A
query first looks in its own tile; the distance found there says which other tiles can hold
something nearer, and only those are searched too. Points at one place are thinned first: only
the smallest ids there can ever be among the nearest, so a crowded place costs no more than others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import ensure_checkpoint_dir

# Reference points per tile, and tiles at most; their bounds are sent to every task.
TILE = 2_000
MOST_TILES = 1 << 14
# Query places searched in one task; a tile with more is searched in parts.
PART = 4_000
# Distances held in memory at once.
BLOCK = 1 << 22

FOUND = "x double, y double, distance2 array<double>, id array<bigint>, value array<double>"


def z_order(x: Column, y: Column, low: tuple[float, float], high: tuple[float, float]) -> Column:
    """Place on a Z-order curve over the given rectangle, as a double; places outside are moved to its edge."""
    def bits(value: Column, least: float, most: float) -> Column:
        share = (value - least) / ((most - least) or 1.0)
        cell = (F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * ((1 << 24) - 1)).cast("long")
        # Spread 24 bits out so that each is followed by a free one.
        for shift, mask in ((16, 0xFF0000FFFF), (8, 0xFF00FF00FF00FF), (4, 0xF0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
        return cell

    return (bits(x, low[0], high[0]) + 2 * bits(y, low[1], high[1])).cast("double")


def _search(places: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``points`` of every place within its ``reach2``; of equally distant ones the smaller ids.

    One row per place, with arrays: so its coordinates are not repeated for every point.
    """
    points = points.sort_values("id", kind="stable")
    px, py = points["px"].to_numpy(), points["py"].to_numpy()
    most = min(k, len(points))
    out = []
    step = max(1, BLOCK // max(1, len(points)))
    for at in range(0, len(places), step):
        own = places.iloc[at:at + step]
        row = col = np.zeros(0, dtype=int)
        d2 = (own["x"].to_numpy()[:, None] - px) ** 2 + (own["y"].to_numpy()[:, None] - py) ** 2
        if most:
            limit = np.minimum(np.partition(d2, most - 1, axis=1)[:, most - 1], own["reach2"].to_numpy())
            row, col = np.nonzero(d2 <= limit[:, None])
        # Points are in order of their ids, so a stable sort settles ties.
        order = np.lexsort((col, d2[row, col], row))
        row, col = row[order], col[order]
        first = np.searchsorted(row, np.arange(len(own)))
        near = np.arange(len(row)) - first[row] < most
        row, col = row[near], col[near]
        ends = np.searchsorted(row, np.arange(1, len(own)))
        found = {"distance2": d2[row, col], "id": points["id"].to_numpy()[col], "value": points["value"].to_numpy()[col]}
        out.append(pd.DataFrame({
            "x": own["x"].to_numpy(), "y": own["y"].to_numpy(),
            **{name: pd.Series(np.split(values, ends), dtype=object) for name, values in found.items()},
        }))
    return pd.concat(out) if out else pd.DataFrame(columns=["x", "y", "distance2", "id", "value"])


def nearest_points(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``x, y, near``: per distinct place (``x``, ``y``) its ``k`` nearest ``points``, nearest first.

    ``points`` has ``x, y, id, value`` with distinct ids. ``near`` is an array of
    ``struct<distance2, id, value>`` with the squared straight-line distance; of equally distant points the
    smaller id is nearer. With fewer than ``k`` points all are listed; without any there are no rows.
    Coordinates are finite.
    """
    ensure_checkpoint_dir(places.sparkSession)
    place = Window.partitionBy("x", "y").orderBy("id")
    thinned = points.withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k).drop("nth").checkpoint()
    n, *box = thinned.agg(F.count("*"), F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if not n:
        return places.sparkSession.createDataFrame(
            [], "x double, y double, near array<struct<distance2: double, id: bigint, value: double>>"
        )
    curve = z_order(F.col("x"), F.col("y"), tuple(box[:2]), tuple(box[2:]))
    tiles = min(MOST_TILES, -(-n // TILE))
    thinned = thinned.withColumn("z", curve)
    cuts = thinned.approxQuantile("z", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    cuts = np.unique(cuts)
    tile = F.pandas_udf(lambda z: pd.Series(np.searchsorted(cuts, z, side="right")), "long")
    tiled = thinned.select(
        tile("z").alias("tile"), F.col("x").alias("px"), F.col("y").alias("py"), "id", "value"
    ).checkpoint()
    bounds = tiled.groupBy("tile").agg(
        F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1"),
        F.count("*").alias("n"),
    ).orderBy("tile").toPandas()

    def search(wanted: DataFrame) -> DataFrame:
        """Look for the nearest points of ``wanted`` (``tile, x, y, reach2``) in the tile given."""
        parts = wanted.groupBy("tile").agg(F.ceil(F.count("*") / PART).alias("parts"))
        own = F.pmod(F.xxhash64("x", "y"), F.col("parts")).alias("part")
        dealt = wanted.join(parts, "tile").select("tile", own, "x", "y", "reach2")
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        copies = tiled.join(parts, "tile").select("tile", part, "px", "py", "id", "value")
        return dealt.groupBy("tile", "part").cogroup(copies.groupBy("tile", "part")).applyInPandas(
            lambda left, right: _search(left, right, k), FOUND
        )

    @F.pandas_udf("array<long>")
    def others(tile: pd.Series, x: pd.Series, y: pd.Series, reach2: pd.Series) -> pd.Series:
        """The other tiles that come within reach of a place."""
        out = []
        full = bounds["n"].to_numpy() >= k
        x0, x1, y0, y1 = (bounds[c].to_numpy() for c in ("x0", "x1", "y0", "y1"))
        for own, px, py, reach in zip(tile, x, y, reach2):
            if np.isinf(reach):
                # Too few points in its own tile: any full tile has enough up to its farthest corner.
                far = np.maximum(abs(px - x0), abs(px - x1)) ** 2 + np.maximum(abs(py - y0), abs(py - y1)) ** 2
                reach = far[full].min() if full.any() else np.inf
            dx, dy = np.maximum(np.maximum(x0 - px, px - x1), 0), np.maximum(np.maximum(y0 - py, py - y1), 0)
            near = bounds["tile"].to_numpy()[dx ** 2 + dy ** 2 <= reach]
            out.append(near[near != own])
        return pd.Series(out)

    anywhere = F.lit(float("inf"))
    wanted = places.select("x", "y").distinct().select(tile(curve).alias("tile"), "x", "y", anywhere.alias("reach2"))
    inside = search(wanted.checkpoint()).checkpoint()
    reach2 = F.when(F.size("distance2") == k, F.element_at("distance2", -1)).otherwise(anywhere)
    further = inside.select(tile(curve).alias("tile"), "x", "y", reach2.alias("reach2")).select(
        F.explode(others("tile", "x", "y", "reach2")).alias("tile"), "x", "y", "reach2"
    ).checkpoint()
    # Other tiles mostly hold nothing nearer. What they do hold is brought together before the arrays are
    # zipped, which makes them larger.
    found = inside.union(search(further).where(F.size("id") > 0)).repartition("x", "y")
    near = F.flatten(F.collect_list(F.arrays_zip("distance2", "id", "value")))
    return found.groupBy("x", "y").agg(F.slice(F.sort_array(near), 1, k).alias("near"))
