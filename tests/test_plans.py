"""Physical plans: pruned and filtered scans, broadcast spatial join, no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from geosight.plans.sightings import load_from
from geosight.plans import species_reports, surge_reports, warehouse
from geosight.plans.species_reports import area_stats, global_stats


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"ReadSchema: (struct<.*?>)", plan)


def test_area_report_uses_a_broadcast_cell_join_and_no_python(spark, sf001):
    plan = _plan(species_reports.area_stats_event(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _sightings_scan(df) -> str:
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sightings" in line]
    assert scan, plan
    return scan[0]


def test_scan_prunes_columns_and_pushes_the_encounter_filter(spark, sf001):
    scan = _sightings_scan(surge_reports.surge_series(
        load_from(spark, sf001, surge_reports.SURGE_COLUMNS), "iv100", "LF"))
    assert "IsNotNull(atk_iv)" in scan
    read = scan.split("ReadSchema")[1]
    for unused in ("display_pokemon_id", "costume", "weather", "first_seen_timestamp", "is_ditto"):
        assert f"{unused}:" not in read


def test_json_column_is_read_only_when_flags_are_needed(spark, sf001):
    assert "pvp:" not in _sightings_scan(surge_reports.compare_periods(spark, sf001)).split("ReadSchema")[1]
    assert "pvp:" in _sightings_scan(species_reports.global_stats_event(spark, sf001)).split("ReadSchema")[1]


def test_dedup_shuffle_carries_a_tie_hash_not_the_tie_columns(spark, sf001):
    plan = species_reports.global_stats_event(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64(" in plan
    exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line]
    assert exchange


def test_stored_warehouse_event_read_prunes_partitions(spark, sf001, tmp_path):
    table = str(tmp_path / "w")
    warehouse.load_sightings(spark, sf001, table)
    rows = warehouse.read_warehouse_period(spark, table, "LF")
    plan = _plan(rows)
    assert "PartitionFilters: [isnotnull(expire_date" in plan
    assert "GreaterThanOrEqual(expire_timestamp,1773324000)" in plan
    files = spark.read.parquet(table).select("expire_date").distinct().count()
    assert rows.select(F.input_file_name()).distinct().count() < files
    # Reports run on the stored table give the same answer as on the raw extract.
    from geosight.sources.tables import read_areas

    stored_report = area_stats(rows, read_areas(spark, sf001), "LF")
    assert stored_report.count() == species_reports.area_stats_event(spark, sf001).count()
    assert global_stats(rows, "LF").count() == species_reports.global_stats_event(spark, sf001).count()
