"""Means over the nearest neighbours of every place, exactly and without comparing all pairs.

Places at one position are merged first, so a tower block is one point with a
weight. The points meet in the cubes of a grid, which guarantees that all
neighbours within some reach are seen. Points that have enough of them are
done; the others, which lie where there are few points, go on with a wider
grid. Thus every round compares a point with a bounded number of others, and
the later rounds concern ever fewer points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import geo
from refinery.sources.files import stored

# First reach tried, in metres, and how much wider each next one is.
LEAST_REACH = 16
WIDER = 2
# A first reach is small enough if a point shares its cube with about this many others.
CROWD = 40
_AXES = ["px", "py", "pz"]


def _first_reach(points: DataFrame) -> int:
    """The widest reach at which points still meet few others, so that dense towns stay cheap."""
    reach = LEAST_REACH
    while reach * WIDER < geo.FARTHEST_M:
        cube = geo.cell_of([F.col(a) for a in _AXES], 2.0 * reach * WIDER)
        n = points.groupBy(*[c.alias(a) for c, a in zip(cube, "xyz")]).agg(F.count("*").cast("double").alias("n"))
        pairs, total = n.agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
        if not total or pairs > CROWD * total:
            break
        reach *= WIDER
    return reach


def neighbour_means(places: DataFrame, values: Sequence[str], k: int = 15, id_col: str = "id", lat_col: str = "lat",
                    long_col: str = "long") -> DataFrame:
    """Per place: ``n_neighbours`` and the means of ``values`` over its neighbours, the place itself left out.

    ``places`` has one row per ``id_col``. Neighbours are the ``k`` nearest
    other places by great-circle distance in whole metres, and all further
    ones as near as the last of them; if there are fewer, all others are.
    Places without a finite position have no neighbours and are nobody's.
    The means are NULL without neighbours.
    """
    totals = ["n", *[f"sum_{i}" for i in range(len(values))]]
    located = geo.is_position(F.col(lat_col), F.col(long_col))
    places = places.select(F.col(id_col).alias("id"), *[F.when(located, F.col(c).cast("double")).alias(a) for c, a in ((lat_col, "lat"), (long_col, "long"))],
                           *[F.col(v).cast("double").alias(f"own_{i}") for i, v in enumerate(values)])
    points = stored(places.where("lat IS NOT NULL").groupBy("lat", "long").agg(
        F.count("*").alias("n"), *[F.sum(f"own_{i}").alias(f"sum_{i}") for i in range(len(values))]).withColumns(
        dict(zip(_AXES, geo.sphere_point(F.col("lat"), F.col("long"))))), "neighbour-points")
    n_places = points.agg(F.sum("n")).first()[0] or 0
    reach = geo.FARTHEST_M if n_places <= k + 1 else _first_reach(points)
    # A few megabytes of points mean many comparisons, so they are dealt out by number and not by size.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here, there = [F.col(a) for a in _AXES], [F.col(f"to_{a}") for a in _AXES]
    waiting, found = points.select("lat", "long", *_AXES), None
    while True:
        last = reach >= geo.FARTHEST_M
        size = 2.0 * reach
        asking = waiting.select("*", *[c.alias(a) for c, a in zip(geo.cell_of(here, size), "xyz")]).repartition(tasks, "x", "y", "z")
        seen = points.select(*[a.alias(f"to_{n}") for a, n in zip(here, _AXES)], *totals, F.explode(
            geo.cells_within(here, size, reach)).alias("c")).select(*[f"to_{a}" for a in _AXES], *totals, "c.x", "c.y", "c.z")
        # Points are dealt out by cube before they meet others, and grouped within it, so the many pairs never move.
        point = ["x", "y", "z", "lat", "long", *_AXES]
        rings = asking.join(seen, ["x", "y", "z"]).withColumn("away", geo.span_m(here, there)).where(F.lit(last) | (F.col("away") < reach)).groupBy(
            *point, "away").agg(*[F.sum(c).alias(c) for c in totals])
        outward = Window.partitionBy(*point).orderBy("away").rowsBetween(Window.unboundedPreceding, 0)
        rings = rings.select(*point, "away", *[F.sum(c).over(outward).alias(c) for c in totals])
        within = F.struct("away", *totals)
        enough = F.min(F.when(F.col("n") > k, within))
        done = rings.groupBy(*point).agg((F.coalesce(enough, F.max(within)) if last else enough).alias("within"))
        done = stored(done.select("lat", "long", *_AXES, "within"), "neighbours-found")
        complete = done.where("within IS NOT NULL").select("lat", "long", *[F.col(f"within.{c}").alias(c) for c in totals])
        found = complete if found is None else found.union(complete)
        waiting = done.where("within IS NULL").drop("within")
        if last or waiting.isEmpty():
            break
        reach = min(reach * WIDER, geo.FARTHEST_M)
    others = F.coalesce(F.col("n") - 1, F.lit(0))
    means = [((F.col(f"sum_{i}") - F.col(f"own_{i}")) / F.nullif(others, F.lit(0))).alias(v) for i, v in enumerate(values)]
    return places.join(found, ["lat", "long"], "left").select(F.col("id").alias(id_col), others.alias("n_neighbours"), *means)
