"""Area polygons: validation, grid cells and the spatial join of points to areas.

The spatial join is an equi-join on a grid cell followed by the exact
containment test.  Each area's bounding box is cut into square cells whose
side is a power of two in degrees, so a point's cell is computed exactly.
For every (area, cell) only the ring edges that can affect points of that
cell are kept, and cells where no edge is left (wholly outside the ring) are
dropped.  The cell table grows with the areas, not with the sightings; it is
broadcast when a bound on its size is under a limit and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosight.functions import geometry as G

# Grid resolution: cells of 1/64 degree (about 1.7 km of latitude).  An area whose
# box would span more than MAX_CELLS_PER_RING cells gets a coarser level of its own,
# by powers of two, which leaves the cells of all other areas as they are.  Powers of
# two keep a point's cell number exact in floating point.
DEFAULT_CELLS_PER_DEGREE = 64
LEVELS = tuple(DEFAULT_CELLS_PER_DEGREE / 2**i for i in range(17))
MAX_CELLS_PER_RING = 4096
# Broadcast the cell table only while it holds at most this many edges.
MAX_BROADCAST_EDGES = 2_000_000


def parse_areas(areas: DataFrame, distinct: bool = True) -> DataFrame:
    """(area_name, coordinates) rows with ``reason`` and the parsed ``ring``; exact repeats once
    unless ``distinct`` is off.

    Tokens and ring are added as separate columns so each ring is parsed once
    per row rather than once per use.
    """
    rows = areas.select(F.col("AreaName").alias("area_name"), F.col("Coordinates").alias("coordinates"))
    if distinct:
        rows = rows.distinct()
    return (
        rows
        .withColumn("_tokens", G.vertex_tokens("coordinates"))
        .withColumn("_ring", G.ring_from_tokens("_tokens"))
        .withColumn("reason", G.ring_reason("coordinates", "_tokens", "_ring"))
        .withColumn("ring", F.when(F.col("reason").isNull() | F.col("reason").isin("too_few_vertices", "not_closed"),
                                   F.col("_ring")))
        .drop("_tokens", "_ring")
    )


def validate_areas(areas: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct (AreaName, Coordinates) with validity, reason, size and box.

    Columns: area_name, coordinates, valid, reason, n_vertices, min_lat,
    max_lat, min_lon, max_lon, ring.  With ``distinct`` off, exact repeats
    are kept (for consumers that deduplicate later anyway).
    """
    checked = parse_areas(areas, distinct)
    valid = F.col("reason").isNull()
    box = checked.withColumn("_lats", F.transform("ring", lambda v: v["lat"])).withColumn(
        "_lons", F.transform("ring", lambda v: v["lon"])
    )
    return box.select(
        "area_name",
        "coordinates",
        valid.alias("valid"),
        "reason",
        F.when(F.col("ring").isNotNull(), F.size("ring")).cast("int").alias("n_vertices"),
        F.when(valid, F.array_min("_lats")).alias("min_lat"),
        F.when(valid, F.array_max("_lats")).alias("max_lat"),
        F.when(valid, F.array_min("_lons")).alias("min_lon"),
        F.when(valid, F.array_max("_lons")).alias("max_lon"),
        F.when(valid, F.col("ring")).alias("ring"),
    )


def valid_areas(areas: DataFrame, distinct: bool = True) -> DataFrame:
    """Usable areas: ``area_name``, ``ring`` and bounding box of valid rings."""
    return validate_areas(areas, distinct).where("valid").select(
        "area_name", "ring", "min_lat", "max_lat", "min_lon", "max_lon"
    )


def with_level(valid: DataFrame, cells_per_degree: float | None = None,
               max_cells_per_ring: int = MAX_CELLS_PER_RING) -> DataFrame:
    """Adds ``_level``, the cells per degree: the finest at which the area's widest ring has few enough cells.

    All rings of one area name share a level, so a point meets the area once.
    """
    if cells_per_degree is not None:
        return valid.withColumn("_level", F.lit(float(cells_per_degree)))
    width, height = F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon")
    fitting = [F.when((width * k + 2) * (height * k + 2) <= max_cells_per_ring, F.lit(k)) for k in LEVELS]
    own = F.coalesce(*fitting, F.lit(LEVELS[-1]))
    return valid.withColumn("_level", F.min(own).over(Window.partitionBy("area_name")))


def area_cells(levelled: DataFrame) -> DataFrame:
    """(area_name, _level, cell_x, cell_y, rings) for every grid cell an area's rings can reach.

    ``rings`` holds the set of per-ring edge lists relevant to the cell (exact
    repeats collapse).  An area name with several valid rings covers their union.
    """
    k = F.col("_level")
    with_edges = levelled.select(
        "area_name", "_level",
        G.ring_edges("ring").alias("edges"),
        F.floor(F.col("min_lat") * k).alias("x0"),
        F.floor(F.col("max_lat") * k).alias("x1"),
        F.floor(F.col("min_lon") * k).alias("y0"),
        F.floor(F.col("max_lon") * k).alias("y1"),
    )
    cells = (
        with_edges
        .withColumn("cell_x", F.explode(F.sequence("x0", "x1")))
        .withColumn("cell_y", F.explode(F.sequence("y0", "y1")))
    )
    near = G.edges_near_cell(
        F.col("edges"),
        F.col("cell_x") / k,
        F.col("cell_y") / k,
        (F.col("cell_y") + 1) / k,
    )
    return (
        cells.select("area_name", "_level", "cell_x", "cell_y", near.alias("edges"))
        .where(F.size("edges") > 0)
        .groupBy("area_name", "_level", "cell_x", "cell_y")
        .agg(F.collect_set("edges").alias("rings"))
    )


def grid_plan(levelled: DataFrame) -> tuple[list[float], float]:
    """The levels in use, and a bound on the edges that the cell table holds: cells of each box times its edges."""
    k = F.col("_level")
    cells = ((F.col("max_lat") - F.col("min_lat")) * k + 2) * ((F.col("max_lon") - F.col("min_lon")) * k + 2)
    row = levelled.agg(F.collect_set("_level").alias("levels"),
                       F.coalesce(F.sum(cells * (F.size("ring") - 1)), F.lit(0.0)).alias("edges")).first()
    return sorted(row.levels), row.edges


def inside_any(rings: str, lat: str, lon: str) -> F.Column:
    """Strictly inside at least one of the per-ring edge lists."""
    x, y = F.col(lat), F.col(lon)
    return F.exists(rings, lambda edges: G.strictly_inside(edges, x, y))


def assign_areas(points: DataFrame, areas: DataFrame, lat: str = "lat", lon: str = "lon",
                 cells_per_degree: float | None = None,
                 max_broadcast_edges: int = MAX_BROADCAST_EDGES) -> DataFrame:
    """Pair each point with every valid area strictly containing it (adds ``area_name``).

    ``areas`` is the raw areas table (AreaName, Coordinates).  A point inside
    two overlapping areas yields two rows; a point in none yields no row.
    """
    # Exact repeats of an area row give identical edge lists, which the
    # per-cell set collapses, so no separate distinct pass is needed.
    return assign_rings(points, valid_areas(areas, distinct=False), lat, lon, cells_per_degree, max_broadcast_edges)


def assign_rings(points: DataFrame, rings: DataFrame, lat: str = "lat", lon: str = "lon",
                 cells_per_degree: float | None = None,
                 max_broadcast_edges: int = MAX_BROADCAST_EDGES) -> DataFrame:
    """:func:`assign_areas` for usable rings with their boxes, as :func:`valid_areas` gives them.

    One small job over the areas finds the grid levels in use and bounds the
    cell table's size; the table is broadcast when the bound is under the
    limit, otherwise the join shuffles on the cell key and adaptive
    execution splits hot cells.  A point probes one cell for each level.
    """
    levelled = with_level(rings, cells_per_degree)
    levels, bound = grid_plan(levelled)
    cells = area_cells(levelled)
    # One level, as usual, is a constant and needs no exploding.
    level = F.lit(levels[0]) if len(levels) == 1 else F.explode(F.array(*map(F.lit, levels)).cast("array<double>"))
    keyed = points.withColumn("_level", level).withColumns(
        {"cell_x": F.floor(F.col(lat) * F.col("_level")), "cell_y": F.floor(F.col(lon) * F.col("_level"))})
    if bound <= max_broadcast_edges:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, ["_level", "cell_x", "cell_y"], "inner")
    return joined.where(inside_any("rings", lat, lon)).drop("_level", "cell_x", "cell_y", "rings")
