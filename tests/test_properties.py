"""Invariants that must hold whatever the data: period partition, shares, surge totals, containment symmetry."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from geosight.config import EVENT_END, EVENT_START
from geosight.functions import geometry as G, time as T
from geosight.plans import species_reports, surge_reports
from geosight.plans.sightings import REPORT_COLUMNS, load_from


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return load_from(spark, sf001, REPORT_COLUMNS + ("id", "period")).cache()


def test_periods_partition_the_loaded_sightings(loaded):
    counts = {r.period: r["count"] for r in loaded.groupBy("period").count().collect()}
    assert sum(counts.values()) == loaded.count() and set(counts) <= {"LF", "NE", None}


def test_event_shares_sum_to_100_per_area(spark, sf001):
    sums = species_reports.area_stats_event(spark, sf001).groupBy("area_name").agg(F.sum("percentage").alias("s"))
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums.collect())


def test_surge_totals_equal_global_counters(spark, sf001):
    surge = {(r.metric, r.period): r.n for r in surge_reports.surge_all_metrics(spark, sf001)
             .groupBy("metric", "period").agg(F.sum("n").alias("n")).collect()}
    for period, job in (("LF", species_reports.global_stats_event), ("NE", species_reports.global_stats_non_event)):
        totals = job(spark, sf001).agg(*[F.sum(c).alias(c) for c in
                                         ("iv_100", "iv_0", "little_top_1", "great_top_1", "ultra_top_1")]).first()
        for metric, col in (("iv100", "iv_100"), ("iv0", "iv_0"), ("little_top_1", "little_top_1"),
                            ("great_top_1", "great_top_1"), ("ultra_top_1", "ultra_top_1")):
            assert surge.get((metric, period), 0) == totals[col]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=EVENT_START - 5 * 86400, max_value=EVENT_END + 5 * 86400))
def test_period_matches_plain_python(spark, e):
    got = spark.createDataFrame([(e,)], "e long").select(T.period_of("e"), T.utc_hour("e")).first()
    assert got[0] == ("LF" if EVENT_START <= e <= EVENT_END else "NE")
    assert got[1] == (e % 86400) // 3600


def _square(k: int, n: int) -> str:
    """A concave 'comb' ring scaled by 1/k, started at vertex n and optionally reversed."""
    pts = [(0, 0), (8, 0), (8, 8), (6, 8), (6, 2), (4, 2), (4, 8), (0, 8)]
    pts = pts[n % len(pts):] + pts[:n % len(pts)]
    if k < 0:
        pts = pts[::-1]
    pts = pts + [pts[0]]
    return ", ".join(f"{x / 4} {y / 4}" for x, y in pts)


@settings(max_examples=20, deadline=None)
@given(st.integers(0, 7), st.booleans(), st.integers(-4, 36), st.integers(-4, 36))
def test_containment_ignores_start_vertex_and_direction(spark, start, reverse, x8, y8):
    a = _square(1, 0)
    b = _square(-1 if reverse else 1, start)
    x, y = x8 / 16, y8 / 16
    df = spark.createDataFrame([(a, b, x, y)], "a string, b string, x double, y double")
    row = df.select(
        G.strictly_inside(G.ring_edges(G.ring_check("a")["ring"]), F.col("x"), F.col("y")).alias("a"),
        G.strictly_inside(G.ring_edges(G.ring_check("b")["ring"]), F.col("x"), F.col("y")).alias("b"),
    ).first()
    assert row.a == row.b
    inside_box = 0 < x < 2 and 0 < y < 2
    in_notch = 1 <= x <= 1.5 and y >= 0.5
    assert row.a == (inside_box and not in_notch)
