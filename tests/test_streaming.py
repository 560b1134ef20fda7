"""Streams restarted part way equal the batch jobs; replayed micro-batches change nothing."""

from __future__ import annotations

import glob
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geosight.plans.sightings import REPORT_COLUMNS, WAREHOUSE_COLUMNS, load_from, loaded_sightings
from geosight.plans.species_reports import area_stats_both
from geosight.plans.surge_reports import surge_all
from geosight.plans.warehouse import INCIDENT_COLUMNS, first_by_key
from geosight.sources.tables import read_areas, read_table
from geosight.streaming import jobs
from geosight.streaming.sinks import BATCH_COLUMN
from tests.oracle import assert_frames_match


def _split(spark, df, order_col, parts, work):
    """Write ``df`` as ``parts`` single-file chunks in ``order_col`` order; return the file paths."""
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, parts + 1):
        out = f"{work}/chunk{i}"
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


@pytest.fixture()
def sighting_chunks(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "sightings")
    return raw, _split(spark, raw, "updated", 4, str(tmp_path / "work"))


def _feed(files, folder):
    for i, f in enumerate(files):
        shutil.copy(f, f"{folder}/part-{i:03d}.parquet")


def test_ingest_restart_equals_batch_load(spark, sighting_chunks, tmp_path):
    raw, files = sighting_chunks
    src = tmp_path / "landing"
    src.mkdir()
    run = str(tmp_path / "run")
    _feed(files[:2], src)
    jobs.run_sightings_ingest(spark, str(src), run, max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, f"{src}/part-{i:03d}.parquet")
    got = jobs.run_sightings_ingest(spark, str(src), run, max_files_per_trigger=1)
    expected = loaded_sightings(raw)
    assert_frames_match(got.toPandas(), expected.select(*WAREHOUSE_COLUMNS).toPandas(), ["id"])
    assert spark.read.parquet(f"{run}/sightings").select(BATCH_COLUMN).distinct().count() == 4


def test_replayed_micro_batch_is_idempotent(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "sightings")
    table = str(tmp_path / "t")
    sink = jobs.sightings_sink(table)
    part_a, part_b = raw.randomSplit([0.5, 0.5], seed=1)
    sink(part_a, 0)
    sink(part_b, 1)
    sink(part_b, 1)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("id").distinct().count()
    assert stored.count() == loaded_sightings(raw).count()


def test_area_and_surge_streams_equal_batch(spark, sf001, sighting_chunks, tmp_path):
    raw, files = sighting_chunks
    src = tmp_path / "landing"
    src.mkdir()
    _feed(files, src)
    areas = read_areas(spark, sf001)
    got = jobs.run_area_stats_stream(spark, str(src), areas, str(tmp_path / "areas"), max_files_per_trigger=2)
    loaded = load_from(spark, sf001, REPORT_COLUMNS + ("period",))
    expected = area_stats_both(loaded, areas)
    assert_frames_match(got.toPandas(), expected.toPandas(), ["period", "area_name", "pokemon_id", "form"])
    surge = jobs.run_surge_stream(spark, str(src), str(tmp_path / "surge"), max_files_per_trigger=3)
    assert_frames_match(surge.toPandas(), surge_all(loaded).toPandas(), ["metric", "period", "hourly_date"])


def test_incident_and_raid_streams(spark, sf001, tmp_path):
    incidents = read_table(spark, sf001, "incidents")
    files = _split(spark, incidents, "updated", 2, str(tmp_path / "work"))
    src = tmp_path / "landing"
    src.mkdir()
    _feed(files, src)
    got = jobs.run_incident_ingest(spark, str(src), str(tmp_path / "run"), max_files_per_trigger=1)
    expected = first_by_key(incidents, "id", ["updated", "expiration", "start"]).select(*INCIDENT_COLUMNS)
    assert_frames_match(got.toPandas(), expected.toPandas(), ["id"])
    raids = jobs.stream_gym_raid_log(spark, sf001)
    assert raids.count() == raids.select("id", "batch_id").distinct().count()


def test_running_report_after_a_restart_and_a_replay(spark, sighting_chunks, tmp_path):
    raw, files = sighting_chunks
    src, run = tmp_path / "landing", str(tmp_path / "run")
    src.mkdir()
    _feed(files[:2], src)
    jobs.run_surge_stream(spark, str(src), run, max_files_per_trigger=1)
    # The stored progress of the last micro-batch of both streams is lost, as if they had stopped before noting it.
    for checkpoint in ("_checkpoint", "_report_checkpoint"):
        commits = sorted(glob.glob(f"{run}/{checkpoint}/commits/[0-9]*"), key=lambda f: int(f.split("/")[-1]))
        shutil.move(commits[-1], tmp_path / checkpoint)
        crc = f"{run}/{checkpoint}/commits/.{commits[-1].split('/')[-1]}.crc"
        shutil.move(crc, tmp_path / f"{checkpoint}.crc")
    shutil.copy(files[2], f"{src}/part-002.parquet")
    shutil.copy(files[3], f"{src}/part-003.parquet")
    got = jobs.run_surge_stream(spark, str(src), run, max_files_per_trigger=1)
    expected = surge_all(loaded_sightings(raw, REPORT_COLUMNS + ("period",)))
    assert_frames_match(got.toPandas(), expected.toPandas(), ["metric", "period", "hourly_date"])


def test_ingest_with_bounded_memory(spark, sf001, tmp_path):
    """Made-up order of arrival: copies within a day of the first are dropped, rows a month late are left out."""
    raw = read_table(spark, sf001, "sightings").where("atk_iv IS NOT NULL").orderBy("id", "updated").limit(40)
    first = raw.dropDuplicates(["id"]).withColumn("updated", F.lit(1_774_000_000).cast("long"))
    again = first.where(F.col("pokemon_id") % 2 == 0).withColumn("updated", F.lit(1_774_040_000).cast("long"))
    late = first.limit(1).withColumns({"id": F.lit("late"), "updated": F.lit(1_771_000_000).cast("long")})
    source = tmp_path / "landing"
    for part in (first, again, late):
        part.coalesce(1).write.mode("append").parquet(str(source))
    ids = sorted(r.id for r in first.collect())
    bounded = jobs.run_sightings_ingest(spark, str(source), str(tmp_path / "a"), 1, remember="1 day")
    assert sorted(r.id for r in bounded.collect()) == ids
    unbounded = jobs.run_sightings_ingest(spark, str(source), str(tmp_path / "b"), 1)
    assert sorted(r.id for r in unbounded.collect()) == sorted([*ids, "late"])


def test_extract_source_handles_file_and_folder_tables(spark, sf001, tmp_path):
    folder, pattern = jobs.extract_source(spark, sf001, "sightings")
    assert pattern == "sightings.parquet" and folder == sf001.rstrip("/")
    as_folder = tmp_path / "sightings.parquet"
    as_folder.mkdir()
    shutil.copy(f"{sf001}/sightings.parquet", as_folder / "part-0.parquet")
    folder, pattern = jobs.extract_source(spark, str(tmp_path), "sightings")
    assert pattern is None and folder.endswith("sightings.parquet")
