"""Every query with reference SQL equals DuckDB's answer, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from geosight.plans import (
    area_species, area_views, duckdb_sql as Q, event_windows, geofences, gyms, parks, quality_report,
    species_analysis, species_reports, surge_reports, warehouse,
)
from geosight.streaming import closed_hours
from tests.oracle import assert_matches_sql

SPECIES_KEYS = ["pokemon_id", "form"]

CASES = [
    (species_reports.area_stats_event, Q.AREA_SPECIES_STATS_EVENT, ["area_name"] + SPECIES_KEYS),
    (species_reports.area_stats_non_event, Q.AREA_SPECIES_STATS_NON_EVENT, ["area_name"] + SPECIES_KEYS),
    (species_reports.global_stats_event, Q.GLOBAL_SPECIES_STATS_EVENT, SPECIES_KEYS),
    (species_reports.global_stats_non_event, Q.GLOBAL_SPECIES_STATS_NON_EVENT, SPECIES_KEYS),
    (surge_reports.surge_iv100_event, Q.hourly_metric_counts("iv100", "LF"), ["hourly_date"]),
    (surge_reports.surge_iv0_non_event, Q.hourly_metric_counts("iv0", "NE"), ["hourly_date"]),
    (surge_reports.surge_little_event, Q.hourly_metric_counts("little_top_1", "LF"), ["hourly_date"]),
    (surge_reports.surge_great_non_event, Q.hourly_metric_counts("great_top_1", "NE"), ["hourly_date"]),
    (surge_reports.surge_ultra_event, Q.hourly_metric_counts("ultra_top_1", "LF"), ["hourly_date"]),
    (surge_reports.surge_all_metrics, Q.HOURLY_ALL_METRIC_COUNTS, ["metric", "period", "hourly_date"]),
    (surge_reports.compare_periods, Q.PERIOD_COMPARISON, SPECIES_KEYS),
    (surge_reports.hourly_profile_local, Q.HOURLY_PROFILE_BERLIN, ["period", "hour_of_day"]),
    (geofences.validate_geofences, Q.AREA_VALIDATION, ["area_name", "coordinates"]),
    (geofences.sighting_areas, Q.SIGHTING_AREA_PAIRS, ["id", "area_name"]),
    (geofences.section_areas, Q.SECTION_CATALOGUE, ["section", "area_name"]),
    (area_views.top_species_per_area, Q.TOP_SPECIES_PER_AREA, ["area_name", "period", "rank"]),
    (species_analysis.species_size_stats, Q.SPECIES_SIZE_STATS, SPECIES_KEYS),
    (species_analysis.species_hotspot_cells, Q.SPECIES_HOTSPOT_CELLS, ["pokemon_id", "rank"]),
    (species_analysis.shiny_odds_intervals, Q.SHINY_WILSON_INTERVALS, SPECIES_KEYS),
    (species_analysis.nest_candidates, Q.NEST_CANDIDATES, ["spawn_id"]),
    (species_analysis.ditto_disguise_breakdown, Q.DISGUISE_RATES, ["display_pokemon_id", "period"]),
    (species_analysis.spawnpoint_activity, Q.SPAWNPOINT_ACTIVITY, ["spawn_id"]),
    (species_analysis.spawnpoint_despawn_second, Q.SPAWNPOINT_DESPAWN_SECOND, ["spawn_id"]),
    (species_analysis.species_name_lookup, Q.SPECIES_NAME_LOOKUP, ["pokemon_id"]),
    (gyms.gym_latest_state, Q.GYM_LATEST_STATE, ["id"]),
    (gyms.raid_history, Q.RAID_HISTORY_ROWS, ["gym_id", "raid_spawn_timestamp"]),
    (gyms.raid_boss_summary, Q.RAID_BOSS_COUNTS, ["raid_level", "raid_pokemon_id"]),
    (gyms.incident_summary, Q.INCIDENT_DAILY_SUMMARY, ["display_type", "day"]),
    (quality_report.sightings_quality_report, Q.SIGHTINGS_DEFECT_COUNTS, ["check"]),
    (area_views.map_markers, Q.MAP_MARKER_ROWS, ["area_name", "period"] + SPECIES_KEYS),
    (area_views.map_center, Q.MAP_CENTRES, ["area_name", "period"]),
    (area_views.marker_clusters, Q.MARKER_GRID_CLUSTERS, ["area_name", "period", "cell_x", "cell_y"]),
    (area_views.icon_catalogue, Q.ICON_NATURAL_ORDER, ["area_name", "period", "icon_key"]),
    (area_views.table_page_count, Q.REPORT_PAGE_COUNTS, ["area_name", "period"]),
    (area_views.section_summary, Q.SECTION_SIGHTING_TOTALS, ["section", "period"]),
    (area_views.species_location_bias, Q.SPECIES_LOCATION_BIAS, ["area_name", "pokemon_id"]),
    (species_analysis.pvp_rank_entries, Q.PVP_LEAGUE_ENTRIES, ["id", "league", "position"]),
    (species_analysis.species_search, Q.SPECIES_NAME_SEARCH, ["pattern", "pokemon_id"]),
    (area_species.period_uplift_by_area, Q.AREA_PERIOD_UPLIFT, ["area_name"] + SPECIES_KEYS),
    (area_species.species_where_when, Q.BEST_AREA_HOURS, ["period", "pokemon_id", "rank"]),
    (event_windows.find_event_windows, Q.BUSY_HOUR_RUNS, ["start_timestamp"]),
    (species_analysis.species_size_outliers, Q.SIZE_OUTLIERS, ["id"]),
    (parks.nest_parks, Q.PARK_NEST_SPECIES, ["park_id"]),
    (surge_reports.surge_iv100_non_event, Q.hourly_metric_counts("iv100", "NE"), ["hourly_date"]),
    (surge_reports.surge_iv0_event, Q.hourly_metric_counts("iv0", "LF"), ["hourly_date"]),
    (surge_reports.surge_little_non_event, Q.hourly_metric_counts("little_top_1", "NE"), ["hourly_date"]),
    (surge_reports.surge_great_event, Q.hourly_metric_counts("great_top_1", "LF"), ["hourly_date"]),
    (surge_reports.surge_ultra_non_event, Q.hourly_metric_counts("ultra_top_1", "NE"), ["hourly_date"]),
    (geofences.write_geofence_files, Q.WIDE_GEOFENCE_LINES, ["area_name", "line"]),
    (gyms.gym_team_history, Q.GYM_TEAM_RUNS, ["gym_id", "first_batch"]),
    (surge_reports.surge_hour_significance, Q.HOUR_SIGNIFICANCE, ["metric", "period", "hourly_date"]),
    (closed_hours.stream_closed_hours, Q.CLOSED_AREA_HOURS, ["area_name", "hour_start"]),
]


@pytest.fixture(scope="session")
def odd_winners(spark, odd, tmp_path_factory):
    """The odd tables repeat ids with equal ``updated`` but different values; which copy wins
    is left open, so the reference SQL is given the copies this library keeps (plus the rows
    without encounter data, which some queries read)."""
    from pyspark.sql import functions as F

    from geosight.plans.sightings import winning_copies
    from geosight.sources.tables import read_sightings

    raw = read_sightings(spark, odd)
    path = str(tmp_path_factory.mktemp("odd") / "sightings.parquet")
    winning_copies(raw).unionByName(raw.where(F.col("atk_iv").isNull())).write.parquet(path)
    return {"sightings": path}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, folder, query, sql, keys):
    data_dir = request.getfixturevalue(folder)
    reads_all_rows = query in (species_analysis.spawnpoint_despawn_second, quality_report.sightings_quality_report,
                               closed_hours.stream_closed_hours)
    overrides = request.getfixturevalue("odd_winners") if folder == "odd" and not reads_all_rows else None
    assert_matches_sql(query(spark, data_dir), data_dir, sql, keys, overrides=overrides)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_warehouse_loads_match_reference_sql(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    overrides = request.getfixturevalue("odd_winners") if folder == "odd" else None
    assert_matches_sql(warehouse.load_sightings(spark, data_dir, str(tmp_path / "s")), data_dir,
                       Q.LOADED_SIGHTINGS, ["id"], overrides=overrides)
    assert_matches_sql(warehouse.load_spawnpoints(spark, data_dir, str(tmp_path / "p")), data_dir,
                       Q.FIRST_SPAWNPOINTS, ["id"])
    assert_matches_sql(warehouse.load_incidents(spark, data_dir, str(tmp_path / "i")), data_dir,
                       Q.FIRST_INCIDENTS, ["id"])
    assert_matches_sql(warehouse.append_gym_raids(spark, data_dir, str(tmp_path / "g")), data_dir,
                       Q.RAID_LOG_ROWS, ["id", "batch_id"])
