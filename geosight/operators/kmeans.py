"""Per-group k-means (Lloyd's algorithm) over all groups at once.

The points are written once and stay distributed.  As in Spark ML's k-means,
only the model -- k centres per group, a table bounded by the number of
groups, never by the number of points -- travels between the driver and the
executors: each iteration broadcasts the current and previous centres, every
point is assigned to its nearest centre (ties to the lower cluster) under
both, and one partial aggregation per (group, cluster) returns the new
means, the counts and how many points changed cluster.  A group holding a
third of all points is therefore still split across tasks.

Points are first counted by position.  The busiest position of a group is its
first centre; each further one is the position farthest from those there are,
and so is the new place of a cluster left empty.  Iteration stops when no point
changes cluster: every centre is then the mean of its points and every point
is nearest to its own centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this many centres are broadcast to the points; more are joined as Spark sees fit.
BROADCAST_CENTRES = 1_000_000

CENTRES_SCHEMA = "grp long, cluster int, cx double, cy double"


def _nearest(prefix: str, k: int, x: Column, y: Column) -> Column:
    """Index of the nearest of the k centres in columns ``{prefix}x{i}``, ``{prefix}y{i}``; ties to the lower.

    Unrolled into plain arithmetic so it runs inside generated code; a
    missing centre (NULL) never wins, and no centre at all gives -1.
    """
    inf = F.lit(float("inf"))
    best_d, best_c = inf, F.lit(-1)
    for i in range(k):
        cx, cy = F.col(f"{prefix}x{i}"), F.col(f"{prefix}y{i}")
        d = F.coalesce((x - cx) * (x - cx) + (y - cy) * (y - cy), inf)
        closer = d < best_d
        best_c = F.when(closer, F.lit(i)).otherwise(best_c)
        best_d = F.least(best_d, d)
    return best_c


def _spread(centres: list[tuple] | None, k: int) -> dict:
    by_group: dict = {}
    for g, c, cx, cy in centres or []:
        by_group.setdefault(g, [None] * (2 * k))
        by_group[g][2 * c], by_group[g][2 * c + 1] = cx, cy
    return by_group


def _table(spark: SparkSession, centres: list[tuple], previous: list[tuple] | None, k: int) -> DataFrame:
    """One row per group with the current (``c``) and previous (``p``) centres spread over columns.

    A missing cluster or a first iteration leaves NULLs.  Built in one piece
    so no join is needed to line the two models up.
    """
    now, before = _spread(centres, k), _spread(previous, k)
    cols = ", ".join(f"{p}x{i} double, {p}y{i} double" for p in "cp" for i in range(k))
    rows = [(g, *v, *before.get(g, [None] * (2 * k))) for g, v in now.items()]
    return spark.createDataFrame(rows, f"grp long, {cols}")


def _first_centres(points: DataFrame) -> list[tuple]:
    """The busiest position of each group as its first centre."""
    busiest = F.max_by(F.struct("x", "y"), F.struct("w", "x", "y"))
    return [(r.grp, 0, r.p.x, r.p.y) for r in points.groupBy("grp").agg(busiest.alias("p")).collect()]


def _with_table(points: DataFrame, table: DataFrame, n_centres: int) -> DataFrame:
    """Joins the centres to the points; they are broadcast up to a fixed size."""
    return points.join(F.broadcast(table) if n_centres <= BROADCAST_CENTRES else table, "grp")


def _step(points: DataFrame, centres: list[tuple], previous: list[tuple] | None, k: int) -> list:
    table = _table(points.sparkSession, centres, previous, k)
    x, y = F.col("x"), F.col("y")
    assigned = _with_table(points, table, len(centres)).select(
        "grp", "x", "y", "w", _nearest("c", k, x, y).alias("cluster"), _nearest("p", k, x, y).alias("before"),
    )
    return assigned.groupBy("grp", "cluster").agg(
        (F.sum(x * F.col("w")) / F.sum("w")).alias("cx"), (F.sum(y * F.col("w")) / F.sum("w")).alias("cy"),
        F.sum("w").alias("n"), F.count_if(F.col("before") != F.col("cluster")).alias("moved"),
    ).collect()


def _reseed(points: DataFrame, centres: list[tuple], k: int) -> list[tuple]:
    """Add a centre for the first missing cluster id of each short group, at its farthest position.

    A group whose positions all are centres already gets none.
    """
    have: dict = {}
    for g, c, _, _ in centres:
        have.setdefault(g, set()).add(c)
    missing = [(g, min(set(range(k)) - cs)) for g, cs in have.items() if len(cs) < k]
    if not missing:
        return centres
    spark = points.sparkSession
    gone = dict(missing)
    table = _table(spark, [c for c in centres if c[0] in gone], None, k).withColumn(
        "missing", F.element_at(F.create_map(*[F.lit(v) for kv in gone.items() for v in kv]), F.col("grp"))
    )
    x, y = F.col("x"), F.col("y")
    nearest_d = F.lit(float("inf"))
    for i in range(k):
        cx, cy = F.col(f"cx{i}"), F.col(f"cy{i}")
        nearest_d = F.least(nearest_d, F.coalesce((x - cx) * (x - cx) + (y - cy) * (y - cy), F.lit(float("inf"))))
    far = (
        _with_table(points, table, len(centres))
        .withColumn("d", nearest_d)
        .where("d > 0")
        .groupBy("grp", "missing")
        .agg(F.max_by(F.struct("x", "y"), "d").alias("p"))
        .collect()
    )
    return centres + [(r.grp, r.missing, r.p.x, r.p.y) for r in far]


def grouped_kmeans(points: DataFrame, k: int) -> DataFrame:
    """(grp, cluster, cx, cy, n) for points ``(grp, x, y)``; clusters numbered from 0 per group.

    A group with fewer than ``k`` distinct positions has one cluster for each.
    """
    pts = points.groupBy(F.col("grp").cast("long").alias("grp"), "x", "y").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    centres, previous = _first_centres(pts), None
    for _ in range(1, k):
        centres = _reseed(pts, centres, k)
    while True:
        stats = _step(pts, centres, previous, k)
        found = [(r.grp, r.cluster, r.cx, r.cy) for r in stats]
        filled = _reseed(pts, found, k)
        if previous is not None and len(filled) == len(found) and not any(r.moved for r in stats):
            break
        centres, previous = filled, centres if len(filled) == len(found) else None
    rows = [(r.grp, r.cluster, r.cx, r.cy, r.n) for r in stats]
    return points.sparkSession.createDataFrame(rows, "grp long, cluster int, cx double, cy double, n long")
