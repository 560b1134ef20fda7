"""The full report run writes every report once, readable back by key, with a complete manifest."""

from __future__ import annotations

from pyspark.sql import functions as F

from geosight.operators.geofence import validate_areas
from geosight.plans import run_all, species_reports, surge_reports
from geosight.sources.reports import read_species_report, read_surge_report
from geosight.sources.tables import read_areas
from geosight.plans.duckdb_sql import REPORT_RUN_MANIFEST
from tests.oracle import assert_frames_match, duck


def test_run_all_reports_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    manifest = run_all.run_all_reports(spark, sf001, out)
    rows = {(r.report, r.area_name, r.period, r.metric): r.row_count for r in manifest.collect()}
    valid = {r.area_name for r in validate_areas(read_areas(spark, sf001)).where("valid").collect()}
    assert {k[1] for k in rows if k[0] == "area_stats"} == valid
    assert len(rows) == 2 * len(valid) + 2 + 10

    expected = duck(sf001, REPORT_RUN_MANIFEST)
    assert_frames_match(manifest.toPandas(), expected, ["report", "area_name", "period", "metric"])

    area = sorted(valid)[0]
    stored = read_species_report(spark, f"{out}/area_stats", "LF", area)
    fresh = species_reports.area_stats_event(spark, sf001).where(F.col("area_name") == area).drop("area_name")
    assert_frames_match(stored.toPandas(), fresh.toPandas(), ["pokemon_id", "form"])
    assert rows[("area_stats", area, "LF", None)] == fresh.count()

    stored_global = read_species_report(spark, f"{out}/global_stats", "NE")
    fresh_global = species_reports.global_stats_non_event(spark, sf001)
    assert_frames_match(stored_global.toPandas(), fresh_global.toPandas(), ["pokemon_id", "form"])

    series = read_surge_report(spark, f"{out}/surge", "great_top_1", "NE")
    assert_frames_match(series.toPandas(), surge_reports.surge_great_non_event(spark, sf001).toPandas(),
                        ["hourly_date"])


def test_rerun_overwrites_stale_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    stale = spark.createDataFrame([(1, 1)], "hourly_date int, n long").withColumn("metric", F.lit("iv100")).withColumn(
        "period", F.lit("XX"))
    stale.write.partitionBy("metric", "period").option("header", True).csv(f"{out}/surge")
    run_all.run_all_reports(spark, sf001, out)
    periods = spark.read.option("header", True).csv(f"{out}/surge").select("period").distinct().collect()
    assert {r.period for r in periods} <= {"LF", "NE"}
