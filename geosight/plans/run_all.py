"""Compute and save every species and surge report in one run, with a manifest.

The reports are made from the stored sightings table, or from the raw extract,
whose loaded rows are then kept on the executors' disks while the three report
plans read them.  Each plan covers all areas and both periods at once:

* area reports  -- one spatial join and one aggregation for all areas;
* global reports -- one aggregation grouped by period;
* surge series  -- one aggregation of all five metrics by (period, hour).

Every report folder is overwritten as a whole, so a report that has become
empty cannot survive from an earlier run.  The manifest lists one row per
report with its row count, including valid areas without sightings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, PERIODS, EventWindow, new_run_dir
from geosight.functions.time import period_of
from geosight.operators.geofence import valid_areas
from geosight.operators.surge import METRICS
from geosight.plans.sightings import REPORT_COLUMNS, load_from
from geosight.plans.species_reports import area_stats_both, global_stats_both
from geosight.plans.surge_reports import surge_all
from geosight.sources.reports import write_species_reports, write_surge_reports
from geosight.sources.tables import read_areas

MANIFEST_COLUMNS = ("report", "area_name", "period", "metric", "row_count")


def _periods() -> F.Column:
    return F.explode(F.array(*[F.lit(p) for p in PERIODS]))


def run_reports(loaded: DataFrame, areas: DataFrame, out_dir: str, window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write the three report sets under ``out_dir`` from loaded sightings, for the event dates in ``window``.

    Returns the manifest with the sightings (or hourly counts) in each report.

    The reports are aggregates (bounded by areas x species, not by
    sightings), so each is kept in memory while it is written and counted
    for the manifest, then released.
    """
    spark = loaded.sparkSession
    loaded = loaded.withColumn("period", period_of("expire_timestamp", window))
    area = area_stats_both(loaded, areas).persist()
    glob = global_stats_both(loaded).persist()
    surge = surge_all(loaded).persist()
    try:
        write_species_reports(area, f"{out_dir}/area_stats", ["period", "area_name"])
        write_species_reports(glob, f"{out_dir}/global_stats", ["period"])
        write_surge_reports(surge, f"{out_dir}/surge")
        listed = manifest(spark, area, glob, surge, areas)
        listed.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    finally:
        for df in (area, glob, surge):
            df.unpersist()
    return spark.read.parquet(f"{out_dir}/manifest").select(*MANIFEST_COLUMNS, "total")


def manifest(spark: SparkSession, area: DataFrame, glob: DataFrame, surge: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows and summed counts of every report, zero for valid areas, periods or metrics left empty."""
    def counted(df: DataFrame, keys: list[str], count: str = "count_poke") -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.sum(count).alias("total"))

    area_frame = valid_areas(areas).select("area_name").distinct().select("area_name", _periods().alias("period"))
    area_rows = area_frame.join(counted(area, ["period", "area_name"]), ["area_name", "period"], "left")
    global_frame = spark.range(1).select(_periods().alias("period"))
    global_rows = global_frame.join(counted(glob, ["period"]), "period", "left")
    surge_frame = spark.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric")
    ).select("metric", _periods().alias("period"))
    surge_rows = surge_frame.join(counted(surge, ["metric", "period"], "n"), ["metric", "period"], "left")
    n = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "total")]
    none = F.lit(None).cast("string")
    return (
        area_rows.select(F.lit("area_stats").alias("report"), "area_name", "period", none.alias("metric"), *n)
        .unionByName(global_rows.select(F.lit("global_stats").alias("report"), F.lit("Global").alias("area_name"),
                                        "period", none.alias("metric"), *n))
        .unionByName(surge_rows.select(F.lit("surge").alias("report"), F.lit("Global").alias("area_name"),
                                       "period", "metric", *n))
    )


def run_all_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every species and surge report for all areas and both periods; returns the manifest."""
    loaded = load_from(spark, data_dir, REPORT_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        listed = run_reports(loaded, read_areas(spark, data_dir), out_dir or new_run_dir(spark, "reports"), window)
    finally:
        loaded.unpersist()
    return listed.select(*MANIFEST_COLUMNS)
