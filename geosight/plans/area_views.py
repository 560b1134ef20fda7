"""Per-area views built on the area species reports: rankings, map layers, icons, pages,
section summaries, location bias and the approximate area statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import PERIODS
from geosight.functions.display import icon_key, natural_key
from geosight.functions.geometry import web_mercator_pixels
from geosight.operators.geofence import assign_areas, valid_areas
from geosight.operators.species import GROUP_KEYS
from geosight.plans.sightings import REPORT_COLUMNS, load_from
from geosight.plans.species_reports import area_stats_both
from geosight.sources.storage import written_once
from geosight.sources.tables import read_areas, read_table

PAGE_SIZE = 10


def _periods() -> F.Column:
    return F.explode(F.array(*[F.lit(p) for p in PERIODS]))


def area_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area species reports of both periods (period, area_name, report columns)."""
    loaded = load_from(spark, data_dir, REPORT_COLUMNS + ("period",))
    return area_stats_both(loaded, read_areas(spark, data_dir))


def top_groups(groups: DataFrame, scope: Sequence[str], k: int) -> DataFrame:
    """The ``k`` largest (pokemon_id, form) groups per scope by count_poke, then id, then form (NULL first)."""
    w = Window.partitionBy(*scope).orderBy(
        F.col("count_poke").desc(), F.col("pokemon_id").asc(), F.col("form").asc_nulls_first()
    )
    return groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_species_per_area(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most seen species-form groups in each area and period."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "form", "lat", "lon", "period"))
    pairs = assign_areas(loaded.where(F.col("period").isNotNull()), read_areas(spark, data_dir))
    counts = pairs.groupBy("area_name", "period", "pokemon_id", "form").agg(F.count(F.lit(1)).alias("count_poke"))
    return top_groups(counts, ["area_name", "period"], k).select(
        "area_name", "period", F.col("rank").cast("int").alias("rank"), "pokemon_id", "form", "count_poke"
    )


MARKER_COUNTERS = ("count_poke", "iv_100", "iv_0", "shinies", "little_top_1", "great_top_1", "ultra_top_1")


def markers(reports: DataFrame, selection: Sequence[str] = ()) -> DataFrame:
    """One marker per species group at its mean position; an empty selection keeps all icons."""
    out = reports.select(
        "area_name", "period", "pokemon_id", "form", icon_key().alias("icon_key"),
        F.col("avg_lat").alias("lat"), F.col("avg_lon").alias("lon"), *MARKER_COUNTERS,
    )
    if selection:
        out = out.where(F.col("icon_key").isin(list(selection)))
    return out


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of every species group per area and period."""
    return markers(area_reports(spark, data_dir))


def centers(marker_rows: DataFrame) -> DataFrame:
    """Unweighted mean of the group centroids per (area_name, period)."""
    return marker_rows.groupBy("area_name", "period").agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    )


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map centre of each area and period."""
    return centers(markers(area_reports(spark, data_dir)))


def clusters(marker_rows: DataFrame, zoom: int = 10, radius_px: int = 30) -> DataFrame:
    """Markers merged on a screen grid of ``radius_px`` pixels at ``zoom``."""
    px, py = web_mercator_pixels("lat", "lon", zoom)
    cells = marker_rows.withColumn("cell_x", F.floor(px / F.lit(radius_px))).withColumn(
        "cell_y", F.floor(py / F.lit(radius_px))
    )
    return cells.groupBy("area_name", "period", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_markers"),
        F.sum("count_poke").alias("count_poke"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
    )


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers clustered on a 30-pixel grid at zoom 10."""
    return clusters(markers(area_reports(spark, data_dir)))


def icons(reports: DataFrame) -> DataFrame:
    """Distinct icon keys per (area_name, period) numbered in natural order."""
    keys = reports.select("area_name", "period", icon_key().alias("icon_key")).distinct()
    w = Window.partitionBy("area_name", "period").orderBy(natural_key("icon_key"), "icon_key")
    return keys.withColumn("position", F.row_number().over(w).cast("int"))


def icon_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species icons available per area and period, for the icon picker."""
    return icons(area_reports(spark, data_dir))


def page_counts(area_rows: DataFrame, global_rows: DataFrame, areas: DataFrame,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """(area_name, period, rows, pages) for every valid area and ``Global``, both periods."""
    counts = area_rows.groupBy("area_name", "period").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        global_rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows")).withColumn("area_name", F.lit("Global"))
    )
    frame = (
        valid_areas(areas).select("area_name").distinct()
        .unionByName(areas.sparkSession.range(1).select(F.lit("Global").alias("area_name")))
        .select("area_name", _periods().alias("period"))
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return frame.join(counts, ["area_name", "period"], "left").select(
        "area_name", "period", rows.alias("rows"), F.ceil(rows / F.lit(page_size)).cast("bigint").alias("pages")
    )


def table_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ten-row pages of every species report (areas and Global, both periods)."""
    # A report has one row per group, so the groups' keys are enough; both kinds of report read them.
    loaded = written_once(load_from(spark, data_dir, (*GROUP_KEYS, "lat", "lon", "period")).where("period IS NOT NULL"),
                          "report-keys")
    areas = read_areas(spark, data_dir)
    area_rows = assign_areas(loaded, areas).select("area_name", "period", *GROUP_KEYS).distinct()
    return page_counts(area_rows, loaded.select("period", *GROUP_KEYS).distinct(), areas)


def section_totals(pairs: DataFrame, catalogue: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (section, period): distinct sightings inside any of the section's areas.

    ``pairs`` holds (id, area_name, period, iv, shiny).  A sighting inside two
    areas of one section counts once: rows are first reduced to one per
    (section, period, id) by an aggregate keyed on the sighting.
    """
    valid_names = valid_areas(areas).select("area_name").distinct()
    members = catalogue.select("section", "area_name").distinct()
    covered = members.join(F.broadcast(valid_names), "area_name", "inner")
    n_areas = covered.groupBy("section").agg(F.countDistinct("area_name").alias("n_areas"))
    per_sighting = (
        pairs.join(F.broadcast(covered), "area_name", "inner")
        .groupBy("section", "period", "id")
        .agg(F.max(F.col("iv") == 100).alias("perfect"), F.max(F.col("shiny") == 1).alias("shiny"))
    )
    totals = per_sighting.groupBy("section", "period").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_if(F.col("perfect")).alias("iv100"),
        F.count_if(F.col("shiny")).alias("shinies"),
    )
    frame = members.select("section").distinct().select("section", _periods().alias("period"))
    n = F.coalesce(F.col("sightings"), F.lit(0)).cast("bigint")
    iv100 = F.coalesce(F.col("iv100"), F.lit(0)).cast("bigint")
    return (
        frame.join(n_areas, "section", "left")
        .join(totals, ["section", "period"], "left")
        .select(
            "section", "period",
            F.coalesce("n_areas", F.lit(0)).cast("bigint").alias("n_areas"),
            n.alias("sightings"),
            iv100.alias("iv100"),
            F.coalesce("shinies", F.lit(0)).cast("bigint").alias("shinies"),
            (F.try_divide(iv100.cast("double"), n) * F.lit(100.0)).alias("iv100_percentage"),
        )
    )


def section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue section and period: sightings inside its areas, perfect and shiny counts."""
    loaded = load_from(spark, data_dir, ("id", "iv", "shiny", "lat", "lon", "period"))
    areas = read_areas(spark, data_dir)
    pairs = assign_areas(loaded.where(F.col("period").isNotNull()), areas)
    return section_totals(pairs, read_table(spark, data_dir, "area_catalogue"), areas)


def location_bias(pairs: DataFrame) -> DataFrame:
    """Species mean position, offset from the area mean and spread, per (area_name, pokemon_id).

    Spread uses population variances, which Spark merges stably across partitions.
    """
    per_species = pairs.groupBy("area_name", "pokemon_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lat").alias("sum_lat"),
        F.sum("lon").alias("sum_lon"),
        F.avg("lat").alias("species_lat"),
        F.avg("lon").alias("species_lon"),
        F.var_pop("lat").alias("var_lat"),
        F.var_pop("lon").alias("var_lon"),
    )
    w = Window.partitionBy("area_name")
    area_n = F.sum("n").over(w)
    return per_species.select(
        "area_name", "pokemon_id", "n", "species_lat", "species_lon",
        (F.col("species_lat") - F.sum("sum_lat").over(w) / area_n).alias("offset_lat"),
        (F.col("species_lon") - F.sum("sum_lon").over(w) / area_n).alias("offset_lon"),
        F.sqrt(F.greatest(F.col("var_lat") + F.col("var_lon"), F.lit(0.0))).alias("spread"),
    )


def species_location_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each species sits inside each area relative to all sightings there."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "lat", "lon"))
    return location_bias(assign_areas(loaded, read_areas(spark, data_dir)))


def approx_distinct_spawnpoints_per_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct spawn points behind the sightings of each area and period (HyperLogLog++)."""
    loaded = load_from(spark, data_dir, ("spawn_id", "lat", "lon", "period"))
    rows = loaded.where(F.col("period").isNotNull() & F.col("spawn_id").isNotNull())
    pairs = assign_areas(rows, read_areas(spark, data_dir))
    return pairs.groupBy("area_name", "period").agg(
        F.approx_count_distinct("spawn_id", rsd).cast("double").alias("distinct_spawns")
    )


def heavy_groups(pairs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Species groups holding at least ``min_share`` of the sightings of their (area_name, period).

    Group counts are exact: grouped at (area, period, species) the table is
    small, so no sketch is needed to find the heavy hitters.
    """
    counts = pairs.groupBy("area_name", "period", "pokemon_id", "form").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("area_name", "period"))
    return (
        counts.withColumn("total", total)
        .where(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select("area_name", "period", "pokemon_id", "form", F.col("n").cast("double").alias("est_count"))
    )


def approx_heavy_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species groups making up at least 5% of sightings in each area and period."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "form", "lat", "lon", "period"))
    pairs = assign_areas(loaded.where(F.col("period").isNotNull()), read_areas(spark, data_dir))
    return heavy_groups(pairs)
