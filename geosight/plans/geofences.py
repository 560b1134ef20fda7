"""Area polygons as data products: validation, wide vertex files, GeoJSON, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import new_run_dir
from geosight.functions import geometry as G
from geosight.functions.time import period_of
from geosight.operators.geofence import assign_areas, validate_areas, valid_areas
from geosight.plans.sightings import load_from
from geosight.sources.tables import read_areas, read_table

VALIDATION_COLUMNS = (
    "area_name", "coordinates", "valid", "reason", "n_vertices",
    "min_lat", "max_lat", "min_lon", "max_lon",
)


def validate_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct area row with validity, the first failed rule and the bounding box."""
    return validate_areas(read_areas(spark, data_dir)).select(*VALIDATION_COLUMNS)


def _csv_field(text) -> F.Column:
    """Quote a CSV field only when it holds a comma, quote or line break."""
    needs = text.rlike('[,"\\r\\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def wide_lines(areas: DataFrame) -> DataFrame:
    """(area_name, header, line): each valid ring as one wide CSV row with its own header.

    The header is ``AreaName,Lat1,Lon1,...,LatN,LonN`` with N the vertex count
    including the closing vertex; numbers keep their original text.  Rings that
    differ only in white space give one row.
    """
    valid = valid_areas(areas)
    header = F.concat_ws(
        ",", F.lit("AreaName"),
        F.array_join(
            F.transform(F.sequence(F.lit(1), F.size("ring")),
                        lambda i: F.concat(F.lit("Lat"), i.cast("string"), F.lit(",Lon"), i.cast("string"))),
            ",",
        ),
    )
    values = F.array_join(F.transform("ring", lambda v: F.concat_ws(",", v["lat_text"], v["lon_text"])), ",")
    line = F.concat_ws(",", _csv_field(F.col("area_name")), values)
    return valid.select("area_name", header.alias("header"), line.alias("line")).distinct()


def ring_id(line: F.Column) -> F.Column:
    """Short stable id of one ring's line, to keep two rings of one area name in separate files."""
    return F.substring(F.sha2(line, 256), 1, 12)


def write_wide_files(lines: DataFrame, out_dir: str) -> None:
    """Write one CSV file per area ring (``area_name=<name>/ring=<id>/part-*.txt``): header, then data line.

    All rows of a ring go to one task and are sorted header-first, so each
    folder holds exactly one two-line file.
    """
    rows = lines.select(
        "area_name",
        ring_id(F.col("line")).alias("ring"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("k"), F.col("header").alias("value")),
            F.struct(F.lit(1).alias("k"), F.col("line").alias("value")),
        )).alias("r"),
    ).select("area_name", "ring", "r.k", "r.value")
    (
        rows.repartition("area_name", "ring")
        .sortWithinPartitions("area_name", "ring", "k")
        .drop("k")
        .write.mode("overwrite")
        .partitionBy("area_name", "ring")
        .text(out_dir)
    )


def write_geofence_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one wide vertex file per area, to a new folder unless ``out_dir`` is given; returns what they hold."""
    lines = wide_lines(read_areas(spark, data_dir))
    write_wide_files(lines, out_dir or new_run_dir(spark, "geofences") + "/files")
    return lines


def read_wide_files(spark: SparkSession, path: str, n_pairs: int) -> DataFrame:
    """Read wide vertex CSV files with ``n_pairs`` coordinate pairs; shorter rows are NULL-padded."""
    cols = ["AreaName string"] + [f"Lat{i} string, Lon{i} string" for i in range(1, n_pairs + 1)]
    return (
        spark.read.schema(", ".join(cols))
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def wide_to_rings(wide: DataFrame) -> DataFrame:
    """(area_name, ring) from a wide table ``AreaName, Lat1, Lon1, ...``.

    Pairs are taken in order up to the first pair whose columns are missing;
    pairs with a NULL or blank value are skipped; empty rings are dropped.
    Each input row gives its own ring, even when two rows share a name.
    """
    present = set(wide.columns)
    pairs = []
    i = 1
    while f"Lat{i}" in present and f"Lon{i}" in present:
        pairs.append((f"Lat{i}", f"Lon{i}"))
        i += 1
    if not pairs:
        return wide.select(F.col("AreaName").alias("area_name"),
                           F.array().cast("array<struct<lat: double, lon: double>>").alias("ring")).limit(0)

    # Long form (row, pos, lat, lon) keeps the plan small however wide the table is.
    pairs_sql = ", ".join(f"{i}, CAST(`{a}` AS STRING), CAST(`{b}` AS STRING)" for i, (a, b) in enumerate(pairs, 1))
    long = wide.withColumn("_row", F.monotonically_increasing_id())
    long = long.selectExpr("_row", "AreaName", f"stack({len(pairs)}, {pairs_sql}) AS (pos, lat, lon)")
    lat, lon = G.strip(F.col("lat")), G.strip(F.col("lon"))
    kept = long.where(lat.isNotNull() & lon.isNotNull() & (lat != "") & (lon != "")).select(
        "_row", "AreaName", "pos", lat.try_cast("double").alias("lat"), lon.try_cast("double").alias("lon")
    )
    rings = kept.groupBy("_row", "AreaName").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lat", "lon"))).alias("vs")
    )
    ring = F.transform("vs", lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon")))
    return rings.select(F.col("AreaName").alias("area_name"), ring.alias("ring"))


def outlines_geojson(areas: DataFrame) -> DataFrame:
    """(area_name, geometry): each distinct valid ring as a GeoJSON Polygon, longitude first."""
    coords = F.transform("ring", lambda v: F.array(v["lon"], v["lat"]))
    geometry = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array(coords).alias("coordinates")))
    return valid_areas(areas).select("area_name", geometry.alias("geometry")).distinct()


def area_outlines_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON polygon of every valid area for map layers."""
    return outlines_geojson(read_areas(spark, data_dir))


def sighting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded sighting paired with each area strictly containing it, with its period."""
    loaded = load_from(spark, data_dir, ("id", "pokemon_id", "form", "lat", "lon", "expire_timestamp"))
    pairs = assign_areas(loaded, read_areas(spark, data_dir))
    return pairs.select(
        "id", "area_name", "pokemon_id", "form", "lat", "lon", "expire_timestamp",
        period_of("expire_timestamp").alias("period"),
    )


def catalogue_areas(catalogue: DataFrame, areas: DataFrame) -> DataFrame:
    """(section, area_name, label, position, has_polygon) per distinct catalogue row.

    ``has_polygon`` needs an exact name match with a valid area.
    """
    names = valid_areas(areas).select("area_name").distinct().withColumn("has_polygon", F.lit(True))
    rows = catalogue.dropDuplicates(["section", "area_name"])
    return (
        rows.join(names, "area_name", "left")
        .select("section", "area_name", "label", "position",
                F.coalesce("has_polygon", F.lit(False)).alias("has_polygon"))
    )


def section_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue areas of every section in display order, flagged when they have a usable polygon."""
    return catalogue_areas(read_table(spark, data_dir, "area_catalogue"), read_areas(spark, data_dir))
