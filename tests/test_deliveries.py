"""Warehouse refresh, daily totals, corrected raid batches, closed hours and the visit plan over repeated deliveries."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from geosight.config import EVENT, EventWindow
from geosight.plans import area_species, daily_totals, raid_deliveries, refresh, species_reports, warehouse
from geosight.plans.sightings import REPORT_COLUMNS, loaded_sightings
from geosight.sources.tables import read_areas, read_table
from geosight.streaming import closed_hours
from tests.oracle import assert_frames_match
from tests.test_repeated_deliveries import snapshots
from tests.test_streaming import _split


def test_refresh_counts_and_goes_on_after_a_failure(spark, sf001, scratch):
    names = ("sightings", "spawnpoints", "gym_snapshots", "incidents")
    delivery = {name: read_table(spark, sf001, name) for name in names}
    broken = dict(delivery, spawnpoints=delivery["spawnpoints"].drop("lat"))
    first = {r.table_name: r for r in refresh.refresh(spark, broken, scratch).collect()}
    assert first["spawnpoints"].error and first["spawnpoints"].rows_stored is None
    second = {r.table_name: r for r in refresh.refresh(spark, delivery, scratch).collect()}
    assert second["spawnpoints"].rows_added == delivery["spawnpoints"].select("id").distinct().count()
    for name in ("sightings", "gym_snapshots", "incidents"):
        assert first[name].error is None and first[name].rows_added == first[name].rows_stored > 0
        assert (second[name].rows_added, second[name].rows_stored) == (0, first[name].rows_stored)
    missing = delivery["sightings"].where("atk_iv IS NULL").count()
    assert first["sightings"].rows_skipped == missing > 0


def test_daily_totals_add_up_to_the_report_of_a_span(spark, sf001, scratch):
    raw, areas, table = read_table(spark, sf001, "sightings"), read_areas(spark, sf001), f"{scratch}/sightings"
    warehouse.load_sightings_into(spark, raw.where("expire_timestamp < 1773360000 OR pokemon_id % 2 = 0"), table)
    daily_totals.update_daily_totals(spark, table, areas, f"{scratch}/totals")
    before = {f: f for f in spark.read.parquet(f"{scratch}/totals").inputFiles()}
    warehouse.load_sightings_into(spark, raw, table)
    totals = daily_totals.update_daily_totals(spark, table, areas, f"{scratch}/totals")
    after = spark.read.parquet(f"{scratch}/totals").inputFiles()
    early = [f for f in after if "day=2026-03-0" in f]
    assert early and all(f in before for f in early)
    assert not any(f in before for f in after if "day=2026-03-2" in f)

    first, last = date(2026, 3, 10), date(2026, 3, 14)
    start = int(datetime(2026, 3, 10, tzinfo=timezone.utc).timestamp())
    window = EventWindow(start=start, end=start + 5 * 86400 - 1)
    report = daily_totals.span_report(totals, first, last)
    loaded = loaded_sightings(raw, REPORT_COLUMNS)
    expected = species_reports.area_stats(loaded, areas, EVENT, window)
    keys = ["area_name", "pokemon_id", "form"]
    assert_frames_match(report.where("area_name <> 'Global'").toPandas(), expected.toPandas(), keys)
    everywhere = species_reports.global_stats(loaded, EVENT, window)
    assert_frames_match(report.where("area_name = 'Global'").select(*everywhere.columns).toPandas(),
                        everywhere.toPandas(), keys[1:])


def test_raid_log_of_parts_and_corrections(spark, scratch):
    """Made-up gyms; the raid start tells which row of a gym is in the log."""
    def send(number: int, rows: list, corrects=()) -> set:
        log = raid_deliveries.store_raid_delivery(spark, snapshots(spark, rows), scratch, number, corrects)
        return {(r.id, r.batch_id, r.delivery, r.raid_spawn_timestamp) for r in log.collect()}

    send(1, [("a", 1, 10, 0), ("b", 1, None, 0), ("a", 2, 20, 0)])
    parts = {("a", 1, 1, 10), ("a", 2, 1, 20), ("c", 1, 2, 30)}
    assert send(2, [("c", 1, 30, 0), ("c", 1, 30, 0), ("a", 1, 99, 0)]) == parts
    assert send(1, [("x", 1, 1, 0)]) == parts
    corrected = {("d", 1, 4, 40), ("a", 2, 1, 20)}
    assert send(4, [("d", 1, 40, 0)], corrects=[1]) == corrected
    assert send(3, [("e", 1, 50, 0)]) == corrected
    assert send(5, [], corrects=[2]) == {("d", 1, 4, 40)}
    assert send(6, [("f", 2, 60, 0)]) == {("d", 1, 4, 40), ("f", 2, 6, 60)}


def test_closed_hours_do_not_depend_on_how_the_stream_is_cut(spark, sf001, tmp_path):
    raw, areas = read_table(spark, sf001, "sightings"), read_areas(spark, sf001)
    files = _split(spark, raw, "updated", 3, str(tmp_path / "work"))
    source = tmp_path / "landing"
    source.mkdir()
    run = str(tmp_path / "run")
    for i, file in enumerate(files):
        (source / f"part-{i}.parquet").write_bytes(open(file, "rb").read())
        got = closed_hours.run_closed_hours(spark, str(source), areas, run, 1)
    whole = closed_hours.stream_closed_hours(spark, sf001)
    assert_frames_match(got.toPandas(), whole.toPandas(), ["area_name", "hour_start"])
    assert got.count() == got.select("area_name", "hour_start").distinct().count() > 0
    late = spark.read.parquet(f"{run}/late")
    hour_end = F.col("expire_timestamp") - F.col("expire_timestamp") % 3600 + 3600
    expected = raw.where(F.col("atk_iv").isNotNull() & (F.col("updated") >= hour_end + 3600))
    assert late.count() == expected.count() > 0


@pytest.mark.parametrize("areas,plan", [
    ({"b": [1, 2], "a": [2, 3], "c": [1, 2, 3, 4], "d": [9]}, [(1, "c", 4, [1, 2, 3, 4], 4), (2, "d", 1, [9], 5)]),
    ({"b": [1, 2], "a": [2, 3]}, [(1, "a", 2, [2, 3], 2), (2, "b", 1, [1], 3)]),
    ({}, []),
])
def test_visit_plan(areas, plan):
    assert area_species.visit_plan(areas) == plan


def test_visit_plan_meets_every_event_species(spark, sf001):
    steps = sorted(area_species.area_visit_plan(spark, sf001).collect())
    species = {r.pokemon_id for r in species_reports.area_stats_event(spark, sf001).select("pokemon_id").distinct().collect()}
    assert {s for step in steps for s in step.new_pokemon_ids} == species and steps[-1].met_species == len(species)
