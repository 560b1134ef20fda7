"""Connected components against a brute-force answer, k-means fixed point, classifier accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosight.functions.geometry import EARTH_RADIUS_M
from geosight.operators.components import component_labels, linked_components
from geosight.operators.kmeans import grouped_kmeans
from geosight.plans import spatial_models
from geosight.plans.sightings import load_from
from geosight.plans.spatial_models import spawn_clusters
from geosight.plans.species_analysis import first_spawnpoints
from geosight.sources.tables import read_table


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _brute_components(points, max_m):
    parent = {i: i for i, _, _ in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(points)):
        for j in range(i + 1, len(points)):
            a, b = points[i], points[j]
            if _haversine(a[1:], b[1:]) <= max_m:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i, _, _ in points:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    pts = []
    # A chain along a street, a dense blob, scattered points and exact duplicates.
    for k in range(30):
        pts.append((k + 1, 46.2 + k * 0.0005, 14.3))
    for k in range(40):
        pts.append((100 + k, 46.3 + rng.uniform(0, 0.0003), 14.4 + rng.uniform(0, 0.0003)))
    for k in range(60):
        pts.append((500 + k, 46.1 + rng.uniform(0, 0.05), 14.0 + rng.uniform(0, 0.05)))
    pts.append((999, 46.3, 14.4))
    pts.append((998, 46.3, 14.4))
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {r.id: (r.component, r.component_size) for r in linked_components(df, 70.0).collect()}
    assert got == _brute_components(pts, 70.0)


@pytest.mark.parametrize(("gap", "clusters"), [(0.00061, 1), (0.0007, 2)])
def test_dense_neighbour_cells_match_brute_force(spark, gap, clusters):
    """Two dense blobs whose nearest points are just within 70 metres, or just beyond."""
    rng = random.Random(11)
    pts = [(k + 1, 46.3 + rng.uniform(0, 0.0002) + (k % 2) * (gap + 0.0002), 14.4 + rng.uniform(0, 0.0002))
           for k in range(1200)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {r.id: (r.component, r.component_size) for r in linked_components(df, 70.0).collect()}
    assert got == _brute_components(pts, 70.0)
    assert len({c for c, _ in got.values()}) == clusters


def test_spawn_point_clusters_match_brute_force(spark, sf001):
    raw = read_table(spark, sf001, "spawnpoints")
    pts = [tuple(r) for r in first_spawnpoints(raw).select("id", "lat", "lon").collect()]
    got = {r.spawn_id: (r.component, r.component_size) for r in spawn_clusters(raw).collect()}
    assert got == _brute_components(pts, 70.0)


def test_component_labels_on_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501)], "u long, v long")
    got = {r.node: r.component for r in component_labels(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 201)) and got[501] == 500


def _kmeans_is_fixed_point(points: list[tuple[int, float, float]], result) -> None:
    by_group = {}
    for r in result:
        by_group.setdefault(r.grp, {})[r.cluster] = (r.cx, r.cy, r.n)
    for g, centres in by_group.items():
        mine = np.array([(x, y) for gg, x, y in points if gg == g])
        ids = sorted(centres)
        c = np.array([centres[i][:2] for i in ids])
        d = ((mine[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        for j, cid in enumerate(ids):
            members = mine[nearest == j]
            assert len(members) == centres[cid][2] >= 1
            assert np.allclose(members.mean(axis=0), c[j], rtol=1e-9, atol=0)


def test_grouped_kmeans_is_a_stable_partition(spark):
    rng = random.Random(3)
    pts = []
    for g in range(3):
        for _ in range(300 if g == 0 else 120):
            cx, cy = rng.choice([(0, 0), (5, 5), (0, 5), (9, 1), (4, 8)])
            pts.append((g, cx + rng.gauss(0, 0.7), cy + rng.gauss(0, 0.7)))
    df = spark.createDataFrame(pts, "grp int, x double, y double")
    result = grouped_kmeans(df, 5).collect()
    assert len(result) == 15
    _kmeans_is_fixed_point(pts, result)


def test_hotspot_kmeans_on_tables(spark, sf001):
    result = spatial_models.hotspot_kmeans(spark, sf001).collect()
    loaded = load_from(spark, sf001, ("pokemon_id", "lat", "lon", "expire_timestamp")).where(
        F.col("expire_timestamp").between(1773324000, 1773691200)
    )
    counts = {r.pokemon_id: r["count"] for r in loaded.groupBy("pokemon_id").count().collect()}
    common = {p for p, n in counts.items() if n >= 100}
    assert {r.pokemon_id for r in result} == common
    pts = [(r.pokemon_id, r.lat, r.lon) for r in loaded.collect() if r.pokemon_id in common]
    renamed = [type("R", (), {"grp": r.pokemon_id, "cluster": r.cluster, "cx": r.center_lat, "cy": r.center_lon,
                              "n": r.n}) for r in result]
    _kmeans_is_fixed_point(pts, renamed)
    assert sum(r.n for r in result) == sum(counts[p] for p in common)


@pytest.mark.parametrize("folder", ["sf001"])
def test_disguise_classifier_ranks_disguises_first(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = spatial_models.ditto_disguise_classifier(spark, data_dir)
    truth = load_from(spark, data_dir, ("id", "is_ditto", "first_seen_timestamp"))
    joined = truth.join(scores, "id").toPandas()
    assert len(joined) == truth.where(F.col("first_seen_timestamp") >= spatial_models.TRAIN_CUTOFF).count()
    assert joined.p_ditto.between(0, 1).all()
    pos = joined[joined.is_ditto == 1].p_ditto.to_numpy()
    neg = joined[joined.is_ditto == 0].p_ditto.to_numpy()
    assert len(pos) > 0
    auc = np.mean([(p > neg).mean() + 0.5 * (p == neg).mean() for p in pos])
    assert auc >= 0.9
