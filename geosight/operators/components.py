"""Connected components of points linked within a distance, as iterative DataFrame joins.

Points are first bucketed on a fine grid whose cells are small enough that
any two points of one cell are linked, so a cell is one node and no pairs
inside a cell are ever formed.  Each cell is compared with the few forward
neighbouring cells within reach: by their bounding boxes and one point each,
and where that leaves it open, by ever finer parts.  Components of the cell graph
are found with the alternating large-star / small-star rounds of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014), which end
in O(log^2 n) rounds; each round is checkpointed to keep lineage short.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosight.functions.geometry import EARTH_RADIUS_M, haversine_m

#: Parts along each side into which an undecided part of a cell is split.
SPLIT = 4
#: Points that are nearer than this, in degrees, count as one place.
ONE_PLACE_DEG = 1e-12


def _cell_deg(max_m: float, radius: float) -> float:
    """Side of a square cell (degrees) whose diagonal stays under ``max_m`` at any latitude."""
    return 0.95 * math.degrees(max_m / radius) / math.sqrt(2.0)


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    out = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v"))
    )
    return _canonical(out)


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list ``(u, v)``; label = smallest node."""
    current = _canonical(edges).checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.subtract(current).limit(1).count() + current.subtract(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    both = _both_ways(current)
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("component"))


def _boxes(points: DataFrame, *keys: Column | str) -> DataFrame:
    """For each group of points its bounding box, one of its points (``at``) and its smallest id."""
    return points.groupBy(*keys).agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east"),
        F.min(F.struct("lat", "lon")).alias("at"), F.min("id").alias("first_id"))


def _judged(pairs: DataFrame, max_m: float, radius: float) -> DataFrame:
    """Pairs of boxes a and b with ``near``: their sample points are linked, and ``open``: only other points may be."""
    a, b = F.col("a"), F.col("b")

    def half_sine(low: str, high: str) -> Column:
        gap = F.greatest(F.lit(0.0), a[low] - b[high], b[low] - a[high])
        return F.pow(F.sin(F.radians(gap) / 2), 2)

    # No two points of the boxes have a smaller haversine than this; the margin below covers rounding.
    widest = F.greatest(*(F.abs(box[side]) for box in (a, b) for side in ("south", "north")))
    least = half_sine("south", "north") + F.pow(F.cos(F.radians(widest)), 2) * half_sine("west", "east")
    within = least <= F.lit(math.sin(max_m / radius / 2) ** 2 * (1 + 1e-9))
    extent = F.greatest(*(box[high] - box[low] for box in (a, b) for low, high in (("south", "north"), ("west", "east"))))
    near = haversine_m(a["at"]["lat"], a["at"]["lon"], b["at"]["lat"], b["at"]["lon"], radius) <= F.lit(max_m)
    return pairs.select("u", "v", "a", "b", near.alias("near"), (~near & within & (extent > ONE_PLACE_DEG)).alias("open"))


def _linked_cells(points: DataFrame, cells: DataFrame, cell: float, max_m: float, radius: float) -> DataFrame:
    """Edges (u, v) between the ``first_id`` of cells that hold points within ``max_m`` of each other.

    Whole cells are compared by their bounding boxes first.  Only where these
    leave it open are both cells split into finer parts, again and again, so
    the points of two dense cells are never all compared.
    """
    zero = F.lit(0).cast("long")
    box = F.struct("cx", "cy", "x", "y", "south", "north", "west", "east", "at")
    whole = cells.withColumns({"x": zero, "y": zero})
    reach = math.degrees(max_m / radius)
    # Longitude reach grows towards the poles; the widest latitude in reach decides it.
    widest = F.least(F.greatest(F.abs("south"), F.abs("north")) + F.lit(reach), F.lit(89.9))
    reach_lon = F.ceil(F.lit(reach) / F.cos(F.radians(widest)) / F.lit(cell)).cast("int")
    # Only forward offsets are probed: the reverse of any cell pair is a forward
    # offset of the other cell, so each pair of cells is tested once.
    probes = (
        whole.withColumn("dx", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(reach / cell)))))
        .withColumn("dy", F.explode(F.sequence(-reach_lon, reach_lon)))
        .where((F.col("dx") > 0) | (F.col("dy") > 0))
        .select(F.col("first_id").alias("u"), box.alias("a"),
                (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"))
    )
    pairs = probes.join(whole.select("cx", "cy", F.col("first_id").alias("v"), box.alias("b")), ["cx", "cy"])
    x, y, side, edges = zero, zero, cell, None
    while True:
        judged = _judged(pairs, max_m, radius).checkpoint()
        linked = judged.where("near").select("u", "v").distinct()
        edges = linked if edges is None else edges.unionByName(linked)
        undecided = judged.where("open").join(linked, ["u", "v"], "left_anti")
        if undecided.isEmpty():
            return edges
        side /= SPLIT
        finer_x, finer_y = (F.floor(F.col(c) / F.lit(side)) for c in ("lat", "lon"))
        parts = _boxes(points, "cx", "cy", x.alias("px"), y.alias("py"), finer_x.alias("x"), finer_y.alias("y"))
        pairs = undecided.select("u", "v", *(
            F.struct(*(F.col(end)[c].alias(c) for c in ("cx", "cy", "x", "y"))).alias(f"in_{end}") for end in ("a", "b")))
        for end in ("a", "b"):
            parent = F.struct("cx", "cy", F.col("px").alias("x"), F.col("py").alias("y"))
            pairs = pairs.join(parts.select(parent.alias(f"in_{end}"), box.alias(end)), f"in_{end}")
        x, y = finer_x, finer_y


def linked_components(points: DataFrame, max_m: float, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """(id, component, component_size) for points ``(id, lat, lon)`` chained within ``max_m`` metres.

    ``component`` is the smallest id of the component; an isolated point is
    its own component of size 1.
    """
    cell = _cell_deg(max_m, radius)
    pts = points.select(
        "id", "lat", "lon",
        F.floor(F.col("lat") / F.lit(cell)).alias("cx"),
        F.floor(F.col("lon") / F.lit(cell)).alias("cy"),
    )
    cells = _boxes(pts, "cx", "cy")
    labels = component_labels(_linked_cells(pts, cells, cell, max_m, radius))
    cell_comp = cells.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "cx", "cy", F.coalesce("component", "first_id").alias("component")
    )
    assigned = pts.join(cell_comp, ["cx", "cy"]).select("id", "component")
    sizes = assigned.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component").select("id", "component", "component_size")
