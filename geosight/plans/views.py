"""Table and map views over stored reports: names, labels, rounding, search, sort, pages,
and the layers a map needs (markers, centres, outlines)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import EVENT
from geosight.functions.display import (
    DISPLAY_LABELS, HIDDEN_COLUMNS, ROUNDED_COLUMNS, icon_url, regex_search, round_display,
)
from geosight.operators.positions import with_position
from geosight.plans.area_views import area_reports, centers, markers
from geosight.plans.geofences import outlines_geojson
from geosight.plans.sightings import REPORT_COLUMNS, load_from
from geosight.plans.species_analysis import name_lookup
from geosight.plans.species_reports import global_stats
from geosight.sources.storage import written_once
from geosight.sources.tables import read_areas, read_table

PAGE_SIZE = 10
UNKNOWN_NAME = "Unknown"
DEFAULT_ICON_BASE = "icons/"


def attach_names(report: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``name`` from the (pokemon_id, name) lookup; a species without an entry is ``Unknown``.

    The lookup is one row per species id (a small dimension), broadcast to the report.
    """
    lookup = names.dropDuplicates(["pokemon_id"]).select("pokemon_id", "name")
    return report.join(F.broadcast(lookup), "pokemon_id", "left").withColumn(
        "name", F.coalesce(F.col("name"), F.lit(UNKNOWN_NAME))
    )


def rename_display(df: DataFrame) -> DataFrame:
    """Report columns under their display labels; other columns keep their names."""
    return df.withColumnsRenamed({c: label for c, label in DISPLAY_LABELS.items() if c in df.columns})


def select_display(df: DataFrame) -> DataFrame:
    """Name and icon first, hidden columns dropped."""
    first = [c for c in ("Name", "name", "Icon", "image_path") if c in df.columns]
    rest = [c for c in df.columns if c not in first and c not in HIDDEN_COLUMNS]
    return df.select(*first, *rest)


def round_for_display(df: DataFrame) -> DataFrame:
    """The nine rate and mean columns coerced to numbers and rounded to three places."""
    return df.withColumns({c: round_display(c) for c in ROUNDED_COLUMNS if c in df.columns})


def sort_order(column: str, ascending: bool = False) -> list[Column]:
    """Sort on one column (NULL last either way), then by count, species and form for stable pages."""
    main = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return [main, F.col("count_poke").desc(), F.col("pokemon_id").asc(), F.col("form").asc_nulls_first()]


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Rows of 1-based ``page`` in ``order`` with their ``position``; past the end is empty.  Planned as a top-k.

    For many or deep pages of one table, store it with :func:`write_sorted`.
    """
    if page < 1:
        raise ValueError("pages count from 1")
    rows = df.orderBy(*order).offset((page - 1) * size).limit(size)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint") + (page - 1) * size)


def write_sorted(df: DataFrame, order: Sequence[Column], path: str) -> None:
    """Store ``df`` in ``order``, each row with its ``position`` from 1."""
    with_position(df, order).write.mode("overwrite").parquet(path)


def read_page(spark: SparkSession, path: str, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a table that :func:`write_sorted` stored; only files that can hold its positions are read."""
    if page < 1:
        raise ValueError("pages count from 1")
    return spark.read.parquet(path).where(F.col("position").between((page - 1) * size + 1, page * size)).orderBy("position")


def page_count(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Number of ``size``-row pages (0 when empty)."""
    return df.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("pages"))


def table_view(report: DataFrame, names: DataFrame, search: str = "", sort_by: str = "count_poke",
               ascending: bool = False, page: int = 1, icon_base: str = DEFAULT_ICON_BASE,
               literal: bool = False, labels: bool = True) -> DataFrame:
    """One page of a species report as the table shows it.

    Names are attached, rates rounded for display, the name search (a
    case-insensitive regular expression unless ``literal``) applied, the whole
    table sorted and then paged, and columns relabelled.  Sorting happens
    before paging, on the rounded values.  ``labels=False`` keeps column
    names (for sinks that reject spaces and symbols in names).
    """
    named = round_for_display(attach_names(report, names)).withColumn(
        "image_path", icon_url(icon_base)
    )
    found = named.where(regex_search("name", search, literal)) if search else named
    paged = paginate(found, sort_order(sort_by, ascending), page)
    return select_display(rename_display(paged) if labels else paged)


def map_layers(report_rows: DataFrame, areas: DataFrame, selection: Sequence[str] = ()) -> DataFrame:
    """Map features of every area and period in one table: markers, centres and outlines.

    ``report_rows`` are area reports of both periods (period, area_name,
    report columns).  Columns: layer, area_name, period, icon_key, lat, lon,
    count_poke, geometry.
    """
    marker_rows = markers(report_rows, selection)
    layer_markers = marker_rows.select(
        F.lit("marker").alias("layer"), "area_name", "period", "icon_key", "lat", "lon", "count_poke",
        F.lit(None).cast("string").alias("geometry"),
    )
    layer_centres = centers(marker_rows).select(
        F.lit("centre").alias("layer"), "area_name", "period", F.lit(None).cast("string").alias("icon_key"),
        F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"),
        F.lit(None).cast("bigint").alias("count_poke"), F.lit(None).cast("string").alias("geometry"),
    )
    layer_outlines = outlines_geojson(areas).select(
        F.lit("outline").alias("layer"), "area_name", F.lit(None).cast("string").alias("period"),
        F.lit(None).cast("string").alias("icon_key"), F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("bigint").alias("count_poke"), "geometry",
    )
    return layer_markers.unionByName(layer_centres).unionByName(layer_outlines)


def flatten_selection(lists: Column) -> Column:
    """Flatten a list of icon-key lists, skipping NULL lists."""
    return F.flatten(F.filter(lists, lambda x: x.isNotNull()))


def areas_in_section(catalogue: DataFrame, section: str) -> DataFrame:
    """(position, label, area_name) of one catalogue section in display order; unknown sections give none."""
    return (
        catalogue.where(F.col("section") == F.lit(section))
        .dropDuplicates(["section", "area_name"])
        .select("position", "label", "area_name")
    )


def global_table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the event-period global report as the table shows it."""
    loaded = load_from(spark, data_dir, REPORT_COLUMNS)
    names = name_lookup(read_table(spark, data_dir, "species_names"))
    return table_view(global_stats(loaded, EVENT), names, labels=False)


def map_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All map layers (markers, centres, outlines) for every area and period."""
    # Markers and centres both read the reports, which are small.
    return map_layers(written_once(area_reports(spark, data_dir), "map-reports"), read_areas(spark, data_dir))

