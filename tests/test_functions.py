"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from geosight.config import EVENT_END, EVENT_START
from geosight.functions import display, geometry as G, quality, stats, time as T


def test_period_edges(spark):
    rows = [(EVENT_START - 1,), (EVENT_START,), (EVENT_END,), (EVENT_END + 1,), (None,)]
    df = spark.createDataFrame(rows, "e long")
    got = [r[0] for r in df.select(T.period_of("e")).collect()]
    assert got == ["NE", "LF", "LF", "NE", None]


def test_hour_of_day_utc_and_local(spark):
    df = spark.createDataFrame([(1700056800,)], "e long")
    row = df.select(T.utc_hour("e").alias("u"), T.local_hour("e", "Europe/Berlin").alias("b")).first()
    assert (row.u, row.b) == (14, 15)


def test_hour_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1773324000,)], "e long")
    assert df.select(T.local_hour("e", "Europe/Berlin")).first()[0] == 15
    assert df.select(T.utc_date("e").cast("string")).first()[0] == "2026-03-12"


def test_iv_score(spark):
    df = spark.createDataFrame([(15, 15, 15), (0, 0, 0), (15, 15, 14), (None, 1, 1), (1, None, 1)], "a int, d int, s int")
    got = [r[0] for r in df.select(quality.iv_score("a", "d", "s")).collect()]
    assert got == [Decimal("100.00"), Decimal("0.00"), Decimal("97.78"), None, None]


# Made-up pvp documents for the test, including malformed ones.
PVP_CASES = [
    ('{"great":[{"competition_rank":7},{"competition_rank":1}]}', 1),
    ('{"great":[{"competition_rank":1},{"competition_rank":1}]}', 1),
    ('{"great":[{"competition_rank":"1"}]}', 1),
    ('{"great":[{"competition_rank":1.0}]}', 1),
    ('{"great":[{"competition_rank":2}]}', 0),
    ('{"great":[]}', 0),
    ('{"little":[{"competition_rank":1}]}', 0),
    (None, 0),
    ('{"great":[{"competition_rank":1}', 0),
    ('[{"great":[{"competition_rank":1}]}]', 0),
    ('{"great":[{"rank":1}]}', 0),
]


@pytest.mark.parametrize("doc,expected", PVP_CASES)
def test_great_rank_flag(spark, doc, expected):
    df = spark.createDataFrame([(doc,)], "pvp string")
    assert df.select(quality.rank_one_flags("pvp")["great_rank_1"]).first()[0] == expected


def test_pvp_entries_positions_and_ranks(spark):
    doc = '{"little":[{"competition_rank":"3"}],"great":[{"competition_rank":7},{"x":1}],"other":[{"competition_rank":1}]}'
    df = spark.createDataFrame([(doc,), ("{bad",), (None,)], "pvp string")
    rows = df.select(F.explode(quality.pvp_entries("pvp")).alias("e")).select("e.*").collect()
    assert [(r.league, r.position, r.competition_rank) for r in rows] == [
        ("little", 1, 3.0), ("great", 1, 7.0), ("great", 2, None)
    ]


def test_json_object_check(spark):
    df = spark.createDataFrame([("{}",), ('{"a":[1]}',), ("[1]",), ('{"a":',), (None,)], "t string")
    assert [r[0] for r in df.select(quality.is_json_object("t")).collect()] == [True, True, False, False, None]


RING = "0 0, 4 0, 4 4, 2 2, 0 4, 0 0"


@pytest.mark.parametrize("x,y,inside", [
    (2.0, 1.0, True), (1.0, 2.0, True), (2.0, 3.0, False), (2.0, 0.0, False), (2.0, 2.0, False),
    (None, 1.0, False), (5.0, 5.0, False), (0.0, 0.0, False),
])
def test_containment_notch_edge_vertex(spark, x, y, inside):
    df = spark.createDataFrame([(RING, x, y)], "c string, x double, y double")
    chk = G.ring_check("c")
    got = df.select(G.strictly_inside(G.ring_edges(chk["ring"]), F.col("x"), F.col("y"))).first()[0]
    assert got is inside


@pytest.mark.parametrize("x,y", [(2.0, 1.0), (1.0, 2.0), (2.0, 3.0), (3.5, 2.5), (0.5, 3.9)])
def test_containment_ignores_direction_and_start(spark, x, y):
    forward = "0 0, 4 0, 4 4, 2 2, 0 4, 0 0"
    backward = "0 4, 2 2, 4 4, 4 0, 0 0, 0 4"
    df = spark.createDataFrame([(forward, backward, x, y)], "a string, b string, x double, y double")
    a = G.strictly_inside(G.ring_edges(G.ring_check("a")["ring"]), F.col("x"), F.col("y"))
    b = G.strictly_inside(G.ring_edges(G.ring_check("b")["ring"]), F.col("x"), F.col("y"))
    r = df.select(a.alias("a"), b.alias("b")).first()
    assert r.a == r.b


@pytest.mark.parametrize("text,reason,n", [
    ("1 5, 3 5, 2 7, 1 5", None, 4),
    ("  1 5 ,3   5,2 7,  1 5  ", None, 4),
    ("1 5, 3 5, 2 7, 1 6", "not_closed", 4),
    ("1 5, 3 5, 1 5", "too_few_vertices", 3),
    ("1 5, 3 5O, 2 7, 1 5", "non_numeric", None),
    ("1 5, 3, 2 7, 1 5", "non_numeric", None),
    ("   ", "null_ring", None),
    (None, "null_ring", None),
    ("1.0 5, 3 5, 2 7, 1 5.000", None, 4),
])
def test_ring_validation(spark, text, reason, n):
    from geosight.operators.geofence import validate_areas

    df = spark.createDataFrame([("A", text)], "AreaName string, Coordinates string")
    row = validate_areas(df).first()
    assert (row.reason, row.n_vertices, row.valid) == (reason, n, reason is None)


def test_icon_key_and_natural_order(spark):
    df = spark.createDataFrame([(10, 0), (2, 61), (2, 0), (2, 9), (3, None)], "pokemon_id int, form int")
    keys = df.select(display.icon_key().alias("k")).orderBy(display.natural_key("k")).collect()
    assert [r.k for r in keys] == ["2.png", "2_f9.png", "2_f61.png", "3.png", "10.png"]


def test_display_rounding(spark):
    df = spark.createDataFrame([("0.0625",), ("0.5015",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(display.round_display("v")).collect()] == [0.062, 0.501, None, None]


def test_regex_search_is_case_and_accent_insensitive(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Mr. Beta",), ("Turbo",), ("Robin",), ("ÉCLAIR",), (None,)], "name string")
    hits = [r.name for r in df.where(display.regex_search("name", "r.b")).collect()]
    assert hits == ["Robin"]
    assert df.where(display.regex_search("name", "éclair")).count() == 1
    assert df.where(display.regex_search("name", "r. b", literal=True)).count() == 1
    assert df.where(display.regex_search("name", "")).count() == 4


def test_wilson_bounds(spark):
    df = spark.createDataFrame([(1, 10), (0, 5), (5, 5)], "k long, n long")
    lo, hi = stats.wilson_bounds(F.col("k"), F.col("n"))
    rows = df.select(lo.alias("lo"), hi.alias("hi")).collect()
    assert rows[0].lo == pytest.approx(0.017875, abs=1e-5) and rows[0].hi == pytest.approx(0.404155, abs=1e-5)
    assert rows[1].lo == pytest.approx(0.0, abs=1e-12) and rows[2].hi == pytest.approx(1.0, abs=1e-12)
