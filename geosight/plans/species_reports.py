"""Species statistics reports by area and globally, for the event and non-event periods.

* Area reports: one row per (area_name, pokemon_id, form) for the sightings
  strictly inside each valid area.  A sighting inside two overlapping areas
  counts in both.
* Global reports: one row per (pokemon_id, form) over all sightings of the
  period, each counted once.

``percentage`` of the event area report is the share of the area's
sightings; the other three reports divide by the number of groups, which is
how these reports have always been published (kept for comparability).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EVENT, NON_EVENT, EventWindow
from geosight.functions.time import period_filter
from geosight.operators.geofence import assign_areas
from geosight.operators.species import (
    AREA_REPORT_COLUMNS, SHARE_OF_GROUPS, SHARE_OF_TOTAL, _rate, add_rates, species_aggregates,
    species_report,
)
from geosight.plans.sightings import REPORT_COLUMNS, load_from
from geosight.sources.tables import read_areas

# Denominator of ``percentage`` per report and period.
AREA_SHARE = {EVENT: SHARE_OF_TOTAL, NON_EVENT: SHARE_OF_GROUPS}
GLOBAL_SHARE = {EVENT: SHARE_OF_GROUPS, NON_EVENT: SHARE_OF_GROUPS}


def area_stats(loaded: DataFrame, areas: DataFrame, period: str,
               window: EventWindow = DEFAULT_WINDOW, share: str | None = None) -> DataFrame:
    """Area species report of one period from loaded sightings and the raw areas table."""
    rows = loaded.where(period_filter(period, "expire_timestamp", window))
    pairs = assign_areas(rows, areas)
    return species_report(pairs, ["area_name"], share or AREA_SHARE[period], with_position=True)


def global_stats(loaded: DataFrame, period: str, window: EventWindow = DEFAULT_WINDOW,
                 share: str | None = None) -> DataFrame:
    """Global species report of one period."""
    rows = loaded.where(period_filter(period, "expire_timestamp", window))
    return species_report(rows, [], share or GLOBAL_SHARE[period], with_position=False)


def area_stats_both(loaded_with_period: DataFrame, areas: DataFrame) -> DataFrame:
    """Area reports of both periods in one plan: (period, area_name, report columns...).

    Expects a ``period`` column; rows with NULL period are ignored.  Each
    period keeps its own ``percentage`` denominator.
    """
    return finished_area_stats(area_groups(loaded_with_period, areas))


def area_groups(loaded_with_period: DataFrame, areas: DataFrame) -> DataFrame:
    """Counts and means of every (period, area_name, pokemon_id, form); the rows may be a stream."""
    pairs = assign_areas(loaded_with_period.where(F.col("period").isNotNull()), areas)
    return species_aggregates(pairs, ["period", "area_name"], with_position=True)


def finished_area_stats(groups: DataFrame) -> DataFrame:
    """:func:`area_groups` with rates and shares, in report order."""
    w = Window.partitionBy("period", "area_name")
    by_total = _rate(F.col("count_poke"), F.sum("count_poke").over(w))
    by_groups = _rate(F.col("count_poke"), F.count("pokemon_id").over(w))
    share = F.lit(None).cast("double")
    for period, kind in AREA_SHARE.items():
        share = F.when(F.col("period") == period, by_total if kind == SHARE_OF_TOTAL else by_groups).otherwise(share)
    return add_rates(groups).withColumn("percentage", share).select("period", "area_name", *AREA_REPORT_COLUMNS)


def global_stats_both(loaded_with_period: DataFrame) -> DataFrame:
    """Global reports of both periods in one plan: (period, report columns...)."""
    rows = loaded_with_period.where(F.col("period").isNotNull())
    return species_report(rows, ["period"], SHARE_OF_GROUPS, with_position=False)


def _area_job(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    loaded = load_from(spark, data_dir, REPORT_COLUMNS)
    return area_stats(loaded, read_areas(spark, data_dir), period)


def _global_job(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    loaded = load_from(spark, data_dir, REPORT_COLUMNS)
    return global_stats(loaded, period)


def area_stats_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species statistics per area for sightings expiring inside the event window."""
    return _area_job(spark, data_dir, EVENT)


def area_stats_non_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species statistics per area for sightings expiring outside the event window."""
    return _area_job(spark, data_dir, NON_EVENT)


def global_stats_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species statistics over all event-period sightings, without areas."""
    return _global_job(spark, data_dir, EVENT)


def global_stats_non_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species statistics over all non-event sightings, without areas."""
    return _global_job(spark, data_dir, NON_EVENT)
