"""Sketch-based and view queries against exact answers computed by brute force in pandas."""

from __future__ import annotations

import json
import math
import re

import numpy as np
from pyspark.sql import functions as F

from geosight.operators.geofence import validate_areas
from geosight.plans import area_views, geofences, species_analysis
from geosight.plans.sightings import load_from
from geosight.sources.tables import read_areas


def test_distinct_spawn_estimates_within_error(spark, sf001):
    got = {(r.area_name, r.period): r.distinct_spawns
           for r in area_views.approx_distinct_spawnpoints_per_area(spark, sf001).collect()}
    pairs = geofences.sighting_areas(spark, sf001)
    loaded = load_from(spark, sf001, ("id", "spawn_id"))
    exact = {(r.area_name, r.period): r.n for r in pairs.join(loaded, "id").where(
        F.col("spawn_id").isNotNull() & F.col("period").isNotNull()
    ).groupBy("area_name", "period").agg(F.countDistinct("spawn_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_level_quantiles_rank_condition(spark, sf001):
    got = species_analysis.approx_level_quantiles(spark, sf001).toPandas()
    data = load_from(spark, sf001, ("pokemon_id", "form", "level", "cp")).toPandas()
    for row in got.itertuples():
        grp = data[(data.pokemon_id == row.pokemon_id)
                   & ((data.form == row.form) if row.form == row.form else data.form.isna())]
        for col, q, value in (("level", 0.5, row.level_p50), ("level", 0.9, row.level_p90),
                              ("cp", 0.5, row.cp_p50), ("cp", 0.9, row.cp_p90)):
            vals = np.sort(grp[col].dropna().to_numpy())
            m = len(vals)
            if m == 0:
                assert value is None or value != value
                continue
            assert value in vals
            lo, hi = np.searchsorted(vals, value, "left") + 1, np.searchsorted(vals, value, "right")
            assert lo <= (q + 0.01) * m + 1 and hi >= (q - 0.01) * m - 1


def test_heavy_species_thresholds(spark, sf001):
    got = {(r.area_name, r.period, r.pokemon_id, r.form): r.est_count
           for r in area_views.approx_heavy_species(spark, sf001).collect()}
    pairs = geofences.sighting_areas(spark, sf001).where(F.col("period").isNotNull()).toPandas()
    pairs["form"] = pairs["form"].astype("object")
    counts = pairs.groupby(["area_name", "period", "pokemon_id", "form"], dropna=False).size()
    totals = pairs.groupby(["area_name", "period"]).size()
    for key, n in counts.items():
        t = totals[key[:2]]
        form = None if (isinstance(key[3], float) and math.isnan(key[3])) else key[3]
        k = (key[0], key[1], key[2], form)
        if n >= 0.05 * t:
            assert k in got and abs(got[k] - n) <= 0.005 * t
        if n < 0.04 * t:
            assert k not in got


def test_geojson_outline_round_trip(spark, sf001):
    valid = {r.area_name: r.ring for r in validate_areas(read_areas(spark, sf001)).where("valid").collect()}
    for r in geofences.area_outlines_geojson(spark, sf001).collect():
        geo = json.loads(r.geometry)
        assert geo["type"] == "Polygon" and len(geo["coordinates"]) == 1
        assert geo["coordinates"][0] == [[v.lon, v.lat] for v in valid[r.area_name]]


def test_wide_files_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "wide")
    lines = geofences.write_geofence_files(spark, sf001, out)
    n_pairs = lines.select(F.max(F.size(F.split("header", ",")))).first()[0] // 2
    rings = {r.area_name: [(v.lat, v.lon) for v in r.ring]
             for r in geofences.wide_to_rings(geofences.read_wide_files(spark, out, n_pairs)).collect()}
    valid = {r.area_name: [(v.lat, v.lon) for v in r.ring]
             for r in validate_areas(read_areas(spark, sf001)).where("valid").collect()}
    assert rings == valid
    header = lines.where(F.col("area_name") == lines.first().area_name).first()
    assert header.header.startswith("AreaName,Lat1,Lon1") and header.line.count(",") == header.header.count(",")


def test_section_summary_counts_each_sighting_once(spark, sf001):
    got = {(r.section, r.period): r for r in area_views.section_summary(spark, sf001).collect()}
    pairs = geofences.sighting_areas(spark, sf001).where(F.col("period").isNotNull())
    cat = spark.read.parquet(f"{sf001}/area_catalogue.parquet").select("section", "area_name").distinct()
    exact = {(r.section, r.period): r.n for r in pairs.join(cat, "area_name").groupBy("section", "period").agg(
        F.countDistinct("id").alias("n")).collect()}
    sections = {r.section for r in cat.collect()}
    assert set(got) == {(s, p) for s in sections for p in ("LF", "NE")}
    for k, row in got.items():
        assert row.sightings == exact.get(k, 0)


def test_species_search_patterns(spark, sf001):
    rows = species_analysis.species_search(spark, sf001).collect()
    assert {r.pattern for r in rows} <= {"r.b", "^mr\\. "}
    for r in rows:
        assert ("r" in r.name.lower()) and r.pokemon_id is not None


def test_icon_positions_are_dense_and_natural(spark, sf001):
    icons = area_views.icon_catalogue(spark, sf001).toPandas()
    for _, grp in icons.groupby(["area_name", "period"]):
        ordered = grp.sort_values("position")
        assert list(ordered.position) == list(range(1, len(grp) + 1))
        keys = [[int(t) for t in re.findall(r"[0-9]+", k)] for k in ordered.icon_key]
        assert keys == sorted(keys)
