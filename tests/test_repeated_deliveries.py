"""Loads, streams and reports over deliveries that are empty, split, late or sent again."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geosight.functions.quality import is_json_object, pvp_entries, rank_one_flags
from geosight.operators.geofence import assign_areas, grid_plan, valid_areas, with_level
from geosight.operators.kmeans import grouped_kmeans
from geosight.plans import geofences, gyms, surge_reports, warehouse
from geosight.plans.quality_report import quality_checks
from geosight.sources.reports import read_surge_report
from geosight.sources.schemas import RAW_SCHEMAS
from geosight.sources.tables import read_table
from geosight.streaming import jobs


def two_files(spark, sf001, tmp_path) -> tuple[str, int]:
    """A landing folder whose first file has no encounter data; returns it and the ids with such data."""
    raw = read_table(spark, sf001, "sightings")
    folder = str(tmp_path / "landing")
    for rows in (raw.where("atk_iv IS NULL").limit(50), raw.where("atk_iv IS NOT NULL").limit(300)):
        rows.coalesce(1).write.mode("append").parquet(folder)
    return folder, spark.read.parquet(folder).where("atk_iv IS NOT NULL").select("id").distinct().count()


def test_load_after_one_that_stored_nothing(spark, sf001, tmp_path):
    raw, table = read_table(spark, sf001, "sightings"), str(tmp_path / "t")
    assert warehouse.load_sightings_into(spark, raw.where("atk_iv IS NULL"), table).count() == 0
    some = raw.where("atk_iv IS NOT NULL").limit(100)
    n = some.select("id").distinct().count()
    assert warehouse.load_sightings_into(spark, some, table).count() == n


def test_streams_start_with_a_file_without_encounters(spark, sf001, tmp_path):
    folder, n = two_files(spark, sf001, tmp_path)
    areas = read_table(spark, sf001, "geofence_areas")
    assert jobs.run_sightings_ingest(spark, folder, str(tmp_path / "a"), 1).count() == n
    assert jobs.run_surge_stream(spark, folder, str(tmp_path / "b"), 1).count() >= 0
    assert jobs.run_area_stats_stream(spark, folder, areas, str(tmp_path / "c"), 1).count() > 0
    empty = str(tmp_path / "empty")
    spark.read.parquet(folder).where("atk_iv IS NULL").coalesce(1).write.parquet(empty)
    assert jobs.run_sightings_ingest(spark, empty, str(tmp_path / "d")).count() == 0


def snapshots(spark, rows):
    """Gym snapshot rows from (id, batch_id, raid start, team)."""
    short = spark.createDataFrame(rows, "id string, batch_id long, raid_spawn_timestamp long, team_id int")
    return spark.createDataFrame([], RAW_SCHEMAS["gym_snapshots"]).unionByName(short, allowMissingColumns=True)


def test_raid_log_of_split_and_repeated_batches(spark, tmp_path):
    table = str(tmp_path / "raids")

    def load(*rows):
        return {(r.id, r.batch_id, r.raid_spawn_timestamp)
                for r in warehouse.append_gym_raids_into(spark, snapshots(spark, rows), table).collect()}

    load(("a", 1, 10, 0), ("b", 2, 20, 0))
    assert load(("b", 1, 11, 0), ("c", 1, None, 0)) == {("a", 1, 10), ("b", 1, 11), ("b", 2, 20)}
    assert load(("a", 1, None, 0), ("b", 1, 12, 0)) == {("b", 1, 12), ("b", 2, 20)}
    assert load(("b", 1, None, 0)) == {("b", 2, 20)}


def test_gym_state_keeps_newer_rows_when_a_batch_comes_late(spark, sf001, tmp_path):
    table = str(tmp_path / "state")
    gyms.upsert_gym_state(spark, snapshots(spark, [("a", 5, None, 1), ("b", 2, None, 1)]), table, 1)
    gyms.upsert_gym_state(spark, snapshots(spark, [("a", 3, None, 2), ("b", 3, None, 2), ("c", 3, None, 2)]), table, 2)
    assert {r.id: r.team_id for r in gyms.read_gym_state(spark, table).collect()} == {"a": 1, "b": 2, "c": 2}
    whole = str(tmp_path / "whole")
    assert gyms.gym_latest_state(spark, sf001, whole).count() == gyms.read_gym_state(spark, whole).count() > 0


def test_surge_series_are_saved_side_by_side(spark, sf001, tmp_path):
    path = str(tmp_path / "surge")
    first = surge_reports.surge_iv100_event(spark, sf001, path).collect()
    surge_reports.surge_little_non_event(spark, sf001, path)
    assert first and sorted(read_surge_report(spark, path, "iv100", "LF").collect()) == sorted(first)
    assert read_surge_report(spark, path, "little_top_1", "NE").count() > 0


def test_geofence_files_are_written(spark, sf001, tmp_path):
    lines = geofences.write_geofence_files(spark, sf001, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").glob("*/*/part-*"))) == lines.count()


def test_league_documents_are_read_strictly(spark):
    docs = {  # made up, partly malformed on purpose
        '{"little": [5, {"competition_rank": 1}]}': (1, 2, True), "{'little': [{'competition_rank': 1}]}": (0, 0, False),
        '{"little": [{"competition_rank": 1}]} more': (0, 0, False), '{"little": [{"competition_rank": "1.0"}]}': (1, 1, True),
        "{}": (0, 0, True), "[1]": (0, 0, False), '{"little": [{"compet': (0, 0, False), "": (0, 0, False),
    }
    rows = spark.createDataFrame([(d,) for d in docs], "pvp string").select(
        "pvp", rank_one_flags()["little_rank_1"].alias("flag"), F.size(pvp_entries()).alias("n"),
        is_json_object("pvp").alias("valid")).collect()
    assert {r.pvp: (r.flag, max(r.n, 0), r.valid) for r in rows} == docs


def test_rows_that_differ_in_the_place_of_a_null_conflict(spark):
    schema = RAW_SCHEMAS["sightings"]
    short = spark.createDataFrame([("a", 5, None), ("a", None, 5)], "id string, cp int, form int")
    raw = spark.createDataFrame([], schema).unionByName(short, allowMissingColumns=True)
    points = spark.createDataFrame([], RAW_SCHEMAS["spawnpoints"])
    found = {r.check: r.n for r in quality_checks(raw, points).collect()}
    assert (found["duplicate_rows"], found["conflicting_ids"]) == (0, 1)


def test_kmeans_keeps_groups_with_few_positions(spark):
    rng = random.Random(1)
    spots = {g: [(rng.random(), rng.random()) for _ in range(20)] for g in range(6)} | {9: [(1.0, 2.0), (3.0, 4.0)]}
    rows = [(g, *rng.choice(s)) for g, s in spots.items() for _ in range(2000)]
    found = grouped_kmeans(spark.createDataFrame(rows, "grp long, x double, y double"), 5).collect()
    sizes = {g: [r.n for r in found if r.grp == g] for g in spots}
    assert all(len(n) == (2 if g == 9 else 5) and min(n) > 0 and sum(n) == 2000 for g, n in sizes.items())


def test_a_huge_area_leaves_the_grid_of_the_others(spark):
    def square(name, x, y, side):
        corners = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
        return name, ", ".join(f"{a} {b}" for a, b in corners)

    areas = spark.createDataFrame([square("town", 46.1, 14.1, 0.2), square("continent", 20.0, -10.0, 60.0)],
                                  "AreaName string, Coordinates string")
    levels = {r.area_name: r["_level"] for r in with_level(valid_areas(areas)).collect()}
    assert levels["town"] == 64 and levels["continent"] <= 1 and len(grid_plan(with_level(valid_areas(areas)))[0]) == 2
    points = spark.createDataFrame([(1, 46.2, 14.2, 30), (2, 50.0, 0.0, 30), (3, 0.0, 0.0, 30)],
                                   "id long, lat double, lon double, level int")
    found = {(r.id, r.area_name, r.level) for r in assign_areas(points, areas).collect()}
    assert found == {(1, "town", 30), (1, "continent", 30), (2, "continent", 30)}
