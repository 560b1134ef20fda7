"""Operators and jobs on small made-up tables, with expectations worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geosight.config import EVENT_START
from geosight.operators.dedup import first_by_key
from geosight.operators.geofence import assign_areas
from geosight.operators.species import SHARE_OF_GROUPS, SHARE_OF_TOTAL, species_report
from geosight.operators.surge import all_metrics_by_hour, hourly_series
from geosight.plans import area_views, geofences, gyms, warehouse

AREAS = [
    ("Square", "0 0, 4 0, 4 4, 0 4, 0 0"),
    ("Right", "2 0, 6 0, 6 4, 2 4, 2 0"),
    ("Square", "0 0, 4 0, 4 4, 0 4, 0 0"),
    ("Broken", "0 0, 1 0, 1 1"),
    ("Bad", "0 0, 1 x, 1 1, 0 0"),
    ("Empty", None),
]


@pytest.fixture()
def areas(spark):
    return spark.createDataFrame(AREAS, "AreaName string, Coordinates string")


def test_overlap_counts_in_both_areas_and_once_globally(spark, areas):
    pts = spark.createDataFrame([("a", 3.0, 1.0), ("b", 1.0, 1.0), ("c", 9.0, 9.0), ("d", 4.0, 2.0)],
                                "id string, lat double, lon double")
    pairs = sorted((r.id, r.area_name) for r in assign_areas(pts, areas, cells_per_degree=2).collect())
    assert pairs == [("a", "Right"), ("a", "Square"), ("b", "Square"), ("d", "Right")]


def test_spatial_join_same_result_without_broadcast(spark, areas):
    pts = spark.range(400).select(
        F.col("id").cast("string").alias("id"),
        (F.col("id") % 20 * 0.31).alias("lat"), (F.floor(F.col("id") / 20) * 0.29).alias("lon"),
    )
    a = {(r.id, r.area_name) for r in assign_areas(pts, areas, cells_per_degree=4).collect()}
    b = {(r.id, r.area_name) for r in assign_areas(pts, areas, cells_per_degree=64, max_broadcast_edges=0).collect()}
    assert a == b and len(a) > 0


def test_invalid_areas_are_reported_and_others_still_work(spark, areas):
    rows = {(r.area_name, r.reason) for r in geofences.validate_areas(areas).collect()}
    assert ("Broken", "too_few_vertices") in rows and ("Bad", "non_numeric") in rows and ("Empty", "null_ring") in rows
    assert sum(1 for name, _ in rows if name == "Square") == 1


def _report_rows(spark):
    rows = [(1, 0), (1, 0), (1, 0), (2, 0)]
    return spark.createDataFrame(
        [(p, f, 10, None, 0, 0, 0, 0, 1.0, 1.0) for p, f in rows],
        "pokemon_id int, form int, level int, iv decimal(5,2), shiny int, little_rank_1 int, "
        "great_rank_1 int, ultra_rank_1 int, lat double, lon double",
    )


def test_share_denominators(spark):
    df = _report_rows(spark)
    total = {r.pokemon_id: r.percentage for r in species_report(df, [], SHARE_OF_TOTAL, False).collect()}
    groups = {r.pokemon_id: r.percentage for r in species_report(df, [], SHARE_OF_GROUPS, False).collect()}
    assert total == {1: 75.0, 2: 25.0}
    assert groups == {1: 150.0, 2: 50.0}


def test_null_species_group_has_null_rates(spark):
    df = spark.createDataFrame(
        [(None, 0, 10, None, 1, 0, 0, 0, 1.0, 1.0)],
        "pokemon_id int, form int, level int, iv decimal(5,2), shiny int, little_rank_1 int, "
        "great_rank_1 int, ultra_rank_1 int, lat double, lon double",
    )
    row = species_report(df, [], SHARE_OF_TOTAL, False).first()
    assert row.count_poke == 0 and row.shiny_odds is None and row.iv100_percentage is None


def test_null_form_is_its_own_group(spark):
    df = spark.createDataFrame(
        [(1, None, 1, None, 0, 0, 0, 0, 0.0, 0.0), (1, 0, 1, None, 0, 0, 0, 0, 0.0, 0.0)],
        "pokemon_id int, form int, level int, iv decimal(5,2), shiny int, little_rank_1 int, "
        "great_rank_1 int, ultra_rank_1 int, lat double, lon double",
    )
    assert species_report(df, [], SHARE_OF_TOTAL, False).count() == 2


def test_sparse_surge_has_only_matching_hours(spark):
    base = EVENT_START - EVENT_START % 86400
    rows = [(base + 3 * 3600 + 5, 100), (base + 5 * 3600, 100), (base + 5 * 3600 + 10, 50)]
    df = spark.createDataFrame(rows, "expire_timestamp long, iv int")
    got = sorted((r.hourly_date, r.iv100) for r in hourly_series(df, "iv100").collect())
    assert got == [(3, 1), (5, 1)]


def test_surge_long_form_drops_zero_counts(spark):
    df = spark.createDataFrame([(3600, 100, 0, 0, 0, "LF")],
                               "expire_timestamp long, iv int, little_rank_1 int, great_rank_1 int, "
                               "ultra_rank_1 int, period string")
    assert [(r.metric, r.hourly_date, r.n) for r in all_metrics_by_hour(df).collect()] == [("iv100", 1, 1)]


def test_first_by_key_keeps_smallest(spark):
    df = spark.createDataFrame([("a", 2, 20), ("a", 1, 10), ("b", 5, 30), ("a", 3, 40)], "id string, u int, cp int")
    got = sorted((r.id, r.cp) for r in first_by_key(df, "id", ["u"]).collect())
    assert got == [("a", 10), ("b", 30)]


def test_keyed_load_keeps_stored_row_and_replay_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "incidents")
    cols = "id string, pokestop_id string, start long, expiration long, display_type int, style int, character int, updated long"
    first = spark.createDataFrame([("a", "s", 0, 10, 1, 1, 1, 1)], cols)
    second = spark.createDataFrame([("a", "s", 0, 20, 1, 1, 1, 2), ("b", "s", 0, 30, 1, 1, None, 2)], cols)
    warehouse.load_incidents_into(spark, first, table)
    warehouse.load_incidents_into(spark, second, table)
    out = warehouse.load_incidents_into(spark, second, table)
    assert sorted((r.id, r.expiration, r.character) for r in out.collect()) == [("a", 10, 1), ("b", 30, None)]


def test_raid_log_replaces_a_replayed_batch(spark, tmp_path):
    table = str(tmp_path / "raids")
    base = {c: None for c in warehouse.GYM_LOG_COLUMNS}
    schema = ", ".join(
        f"{c} {'string' if c in ('id', 'name', 'url', 'partner_id') else 'double' if c in ('lat', 'lon') else 'long' if c.endswith('timestamp') or c == 'batch_id' else 'int'}"
        for c in warehouse.GYM_LOG_COLUMNS
    )

    def snap(batch, level):
        row = dict(base, id="g", lat=1.0, lon=1.0, last_modified_timestamp=1, first_seen_timestamp=1,
                   raid_spawn_timestamp=100, raid_level=level, batch_id=batch)
        return tuple(row[c] for c in warehouse.GYM_LOG_COLUMNS)

    warehouse.append_gym_raids_into(spark, spark.createDataFrame([snap(1, 1), snap(1, 1)], schema), table)
    warehouse.append_gym_raids_into(spark, spark.createDataFrame([snap(2, 1)], schema), table)
    out = warehouse.append_gym_raids_into(spark, spark.createDataFrame([snap(1, 5)], schema), table)
    assert sorted((r.batch_id, r.raid_level) for r in out.collect()) == [(1, 5), (2, 1)]


def test_gym_state_is_order_independent(spark):
    cols = ", ".join(f"{c} {t}" for c, t in zip(
        gyms.GYM_STATE_COLUMNS, ["string", "long", "string", "double", "double", "int", "long", "int", "int"]))
    b1 = spark.createDataFrame([("g", 1, "old", 0.0, 0.0, 1, 1, None, None)], cols)
    b2 = spark.createDataFrame([("g", 2, "new", 0.0, 0.0, 2, 2, 5, 150), ("h", 2, "h", 0.0, 0.0, 0, 2, None, None)], cols)
    forward = gyms.merge_gym_state(gyms.merge_gym_state(None, b1), b2)
    backward = gyms.merge_gym_state(gyms.merge_gym_state(gyms.merge_gym_state(None, b2), b1), b2)
    assert sorted(forward.collect()) == sorted(backward.collect())
    assert {r.id: r.name for r in forward.collect()} == {"g": "new", "h": "h"}


def test_wide_rows_skip_null_pairs_and_stop_at_missing_columns(spark):
    wide = spark.createDataFrame([("A", "1", "5", None, "6", "2", "7"), ("B", " ", "1", None, None, None, None)],
                                 "AreaName string, Lat1 string, Lon1 string, Lat2 string, Lon2 string, "
                                 "Lat3 string, Lon3 string")
    got = {r.area_name: [(v.lat, v.lon) for v in r.ring] for r in geofences.wide_to_rings(wide).collect()}
    assert got == {"A": [(1.0, 5.0), (2.0, 7.0)]}
    only_lat3 = wide.drop("Lon2")
    got2 = {r.area_name: [(v.lat, v.lon) for v in r.ring] for r in geofences.wide_to_rings(only_lat3).collect()}
    assert got2 == {"A": [(1.0, 5.0)]}


def test_page_counts(spark, areas):
    area_rows = spark.createDataFrame([("Square", "LF")] * 23 + [("Right", "NE")] * 10, "area_name string, period string")
    global_rows = spark.createDataFrame([("LF",)], "period string")
    got = {(r.area_name, r.period): (r.rows, r.pages)
           for r in area_views.page_counts(area_rows, global_rows, areas).collect()}
    assert got[("Square", "LF")] == (23, 3) and got[("Right", "NE")] == (10, 1)
    assert got[("Square", "NE")] == (0, 0) and got[("Global", "LF")] == (1, 1) and got[("Global", "NE")] == (0, 0)
    assert len(got) == 6


def test_map_centre_is_unweighted(spark):
    markers = spark.createDataFrame([("A", "LF", 0.0, 0.0, 100), ("A", "LF", 2.0, 2.0, 1)],
                                    "area_name string, period string, lat double, lon double, count_poke long")
    row = area_views.centers(markers).first()
    assert (row.center_lat, row.center_lon) == (1.0, 1.0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_by_key_matches_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    rows = [(rng.choice("abcde"), rng.choice([None, 1, 2, 3]), rng.randint(0, 9)) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, u int, v int")
    got = {r.k: (r.u, r.v) for r in first_by_key(df, "k", ["u", "v"]).collect()}
    expected = {}
    for k, u, v in rows:
        key = (u is None, u if u is not None else 0, v)
        if k not in expected or key < expected[k][0]:
            expected[k] = (key, (u, v))
    assert got == {k: val for k, (_, val) in expected.items()}
    top = {r.k: (r.u, r.v) for r in first_by_key(df, "k", ["u", "v"], descending=True).collect()}
    best = {}
    for k, u, v in rows:
        key = (u is not None, u if u is not None else 0, v)
        if k not in best or key > best[k][0]:
            best[k] = (key, (u, v))
    assert top == {k: val for k, (_, val) in best.items()}


def test_grid_coarsens_for_very_large_areas(spark):
    from geosight.operators.geofence import grid_plan, valid_areas, with_level

    areas = spark.createDataFrame(
        [("World", "-80 -170, 80 -170, 80 170, -80 170, -80 -170"), ("Dot", "1 1, 1.01 1, 1.01 1.01, 1 1")],
        "AreaName string, Coordinates string",
    )
    levels, bound = grid_plan(with_level(valid_areas(areas)))
    assert levels[0] < 1 and levels[1] == 64 and bound < 100_000
    pts = spark.createDataFrame([("a", 10.0, 20.0), ("b", 1.005, 1.001), ("c", 85.0, 0.0), ("d", None, 1.0)],
                                "id string, lat double, lon double")
    pairs = sorted((r.id, r.area_name) for r in assign_areas(pts, areas).collect())
    assert pairs == [("a", "World"), ("b", "Dot"), ("b", "World")]
