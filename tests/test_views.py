"""Table view, map layers and exchange-file readers on made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from geosight.operators.positions import with_position
from geosight.plans import area_views, views
from geosight.sources.files import read_areas_csv, read_name_json


@pytest.fixture()
def report(spark):
    rows = [(i % 7 + 1, 0 if i % 3 else 61, 100 - i, 1.0 / (i + 1), 10.0, 55.5) for i in range(23)]
    return spark.createDataFrame(rows, "pokemon_id int, form int, count_poke long, percentage double, "
                                       "avg_level double, avg_iv double")


@pytest.fixture()
def names(spark):
    # Made-up species names for the test.
    return spark.createDataFrame([(1, "Mr. Beta"), (2, "Turbo"), (3, "Robin")], "pokemon_id int, name string")


def test_pages_split_the_sorted_table(report, names):
    pages = [views.table_view(report, names, page=p).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 3, 0]
    counts = [r["Count Pokes"] for p in pages for r in p]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == 23
    assert views.page_count(report).first()[0] == 3


def test_stored_pages_equal_sorted_pages(spark, report, names, tmp_path):
    order, path = views.sort_order("percentage", ascending=True), str(tmp_path / "sorted")
    views.write_sorted(report.repartition(5), order, path)
    for page in (1, 2, 3, 4):
        stored = [tuple(r) for r in views.read_page(spark, path, page).collect()]
        assert stored == [tuple(r) for r in views.paginate(report, order, page).orderBy("position").collect()]
    positions = [r.position for p in (1, 2, 3) for r in views.table_view(report, names, page=p).orderBy("position").collect()]
    assert positions == list(range(1, 24))
    assert spark.read.parquet(path).inputFiles().__len__() > 1


def test_positions_of_equal_rows_and_none(spark):
    equal = spark.createDataFrame([(1,)] * 50 + [(None,)] * 3, "k int")
    placed = with_position(equal, [F.col("k").asc_nulls_last()], 4).collect()
    assert sorted(r.position for r in placed) == list(range(1, 54))
    assert {r.position for r in placed if r.k is None} == {51, 52, 53}
    assert with_position(equal.limit(0), [F.col("k")]).count() == 0


def test_table_view_labels_names_and_search(report, names):
    page = views.table_view(report, names, search="r.b")
    assert page.columns[:2] == ["Name", "Icon"] and "pokemon_id" not in page.columns and "Pokemon %" in page.columns
    assert {r.Name for r in page.collect()} == {"Robin"}
    unknown = views.table_view(report, names, search="unknown").collect()
    assert unknown and all(r.Name == "Unknown" for r in unknown)
    literal = views.table_view(report, names, search="mr. b", literal=True).collect()
    assert {r.Name for r in literal} == {"Mr. Beta"}


def test_sort_ascending_on_rounded_values_keeps_ties_stable(report, names):
    rows = views.table_view(report, names, sort_by="percentage", ascending=True, page=1).collect()
    values = [r["Pokemon %"] for r in rows]
    assert values == sorted(values)
    assert all(v == round(v, 3) for v in values)


def test_map_layers(spark):
    reports = spark.createDataFrame(
        [("LF", "Square", 1, 0, 5, 1.0, 1.0, 0, 0, 0, 0, 0, 0), ("LF", "Square", 2, 9, 1, 3.0, 3.0, 0, 0, 0, 0, 0, 0)],
        "period string, area_name string, pokemon_id int, form int, count_poke long, avg_lat double, "
        "avg_lon double, iv_100 long, iv_0 long, shinies long, little_top_1 long, great_top_1 long, ultra_top_1 long",
    )
    areas = spark.createDataFrame([("Square", "0 0, 4 0, 4 4, 0 4, 0 0")], "AreaName string, Coordinates string")
    layers = {r.layer: r for r in views.map_layers(reports, areas).collect() if r.layer != "marker"}
    assert (layers["centre"].lat, layers["centre"].lon) == (2.0, 2.0)
    assert json.loads(layers["outline"].geometry)["coordinates"][0][1] == [0.0, 4.0]
    selected = views.map_layers(reports, areas, selection=["2_f9.png"]).where("layer = 'marker'").collect()
    assert [r.icon_key for r in selected] == ["2_f9.png"]


def test_areas_csv_and_name_json(spark, tmp_path):
    csv = tmp_path / "areas.csv"
    csv.write_text('AreaName,Coordinates\nPark,"1 5, 3 5, 2 7, 1 5"\n"Quay, North","0 0, 1 0, 1 1, 0 0"\n')
    rows = {r.AreaName: r.Coordinates for r in read_areas_csv(spark, str(csv)).collect()}
    assert rows == {"Park": "1 5, 3 5, 2 7, 1 5", "Quay, North": "0 0, 1 0, 1 1, 0 0"}
    js = tmp_path / "names.json"
    js.write_text('{\n  "1": "Alpha",\n  "2": "Mr. Beta",\n  "x": "Odd"\n}\n')
    got = {r.species_key: r.name for r in read_name_json(spark, str(js)).collect()}
    assert got == {"1": "Alpha", "2": "Mr. Beta", "x": "Odd"}


def test_flatten_selection_and_section_listing(spark):
    df = spark.createDataFrame([([["1.png"], None, [], ["2_f9.png", "3.png"]],)], "l array<array<string>>")
    assert df.select(views.flatten_selection(F.col("l"))).first()[0] == ["1.png", "2_f9.png", "3.png"]
    cat = spark.createDataFrame([("N", "A", "a", 2), ("N", "B", "b", 1), ("N", "B", "b", 1), ("S", "C", "c", 1)],
                                "section string, area_name string, label string, position int")
    assert [r.area_name for r in views.areas_in_section(cat, "N").orderBy("position").collect()] == ["B", "A"]
    assert views.areas_in_section(cat, "Nowhere").count() == 0


def test_map_layer_table_holds_all_markers_and_centres(spark, sf001):
    layers = {r.layer: r["count"] for r in views.map_layer_table(spark, sf001).groupBy("layer").count().collect()}
    assert layers["marker"] == area_views.map_markers(spark, sf001).count()
    assert layers["centre"] == area_views.map_center(spark, sf001).count()
    assert layers["outline"] > 0
