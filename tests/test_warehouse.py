"""Loads are idempotent, backfills resume, schema changes keep rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geosight.plans import warehouse
from geosight.plans.sightings import WAREHOUSE_COLUMNS, loaded_sightings
from geosight.sources.schemas import FLAG_COLUMNS, SIGHTING_COLUMNS
from geosight.sources.tables import read_table
from tests.oracle import assert_frames_match


def test_replayed_sightings_load_adds_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "s")
    raw = read_table(spark, sf001, "sightings")
    first = warehouse.load_sightings_into(spark, raw.where(F.col("updated") < 1773500000), table).count()
    n = warehouse.load_sightings_into(spark, raw, table).count()
    again = warehouse.load_sightings_into(spark, raw, table).count()
    assert first < n == again == loaded_sightings(raw).count()


def test_backfill_resumes_and_equals_full_load(spark, sf001, tmp_path, monkeypatch):
    raw = read_table(spark, sf001, "sightings")
    run = str(tmp_path / "b")
    args = (spark, raw, f"{run}/t", f"{run}/progress", f"{run}/staging")
    write, written = warehouse._write_ranges, []

    def stopping(rows, table):
        if written:
            raise RuntimeError("stopped")
        written.append(table)
        write(rows, table)

    monkeypatch.setattr(warehouse, "_write_ranges", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.backfill_sightings_into(*args, ranges_per_job=5)
    monkeypatch.setattr(warehouse, "_write_ranges", write)
    done = spark.read.json(f"{run}/progress").count()
    assert done == 5
    full = warehouse.backfill_sightings_into(*args)
    expected = loaded_sightings(raw).select(*WAREHOUSE_COLUMNS)
    assert_frames_match(full.toPandas(), expected.toPandas(), ["id"])
    assert warehouse.backfill_sightings_into(*args).count() == expected.count()


def test_backfill_keeps_the_first_copy_of_ids_that_moved_to_another_day(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "sightings").where(F.col("atk_iv").isNotNull()).limit(300).cache()
    later = raw.withColumns({"updated": F.col("updated") + 1, "expire_timestamp": F.col("expire_timestamp") + 86400 * 9})
    unknown = raw.withColumns({"updated": F.col("updated") - 1, "expire_timestamp": F.lit(None).cast("bigint")})
    both = raw.union(later).union(unknown.where(F.col("pokemon_id") % 2 == 0))
    run = str(tmp_path)
    got = warehouse.backfill_sightings_into(spark, both, f"{run}/t", f"{run}/progress", f"{run}/staging", 3)
    assert_frames_match(got.toPandas(), loaded_sightings(both).toPandas(), ["id"])


def test_add_pvp_columns_then_update_flags(spark, sf001, tmp_path):
    path = str(tmp_path / "stored")
    stored = loaded_sightings(read_table(spark, sf001, "sightings"), SIGHTING_COLUMNS + ("iv",))
    stored.write.parquet(path)
    spark.sql(f"CREATE TABLE pvp_test_table USING parquet LOCATION '{path}'")
    try:
        first = {r.column_name: r.added for r in warehouse.add_pvp_columns(spark, "pvp_test_table").collect()}
        second = {r.column_name: r.added for r in warehouse.add_pvp_columns(spark, "pvp_test_table").collect()}
        table = spark.table("pvp_test_table")
        assert first == {c: True for c in FLAG_COLUMNS} and second == {c: False for c in FLAG_COLUMNS}
        assert table.count() == stored.count()
        assert table.where(F.col("great_rank_1").isNotNull()).count() == 0
        assert dict(table.dtypes)["ultra_rank_1"] == "int"
        updated = warehouse.update_pvp_flags(table, str(tmp_path / "updated"))
        reference = loaded_sightings(read_table(spark, sf001, "sightings"), ["id", *FLAG_COLUMNS])
        assert_frames_match(updated.select("id", *FLAG_COLUMNS).toPandas(), reference.toPandas(), ["id"])
        assert updated.where(F.col("little_rank_1").isNull()).count() == 0
    finally:
        spark.sql("DROP TABLE IF EXISTS pvp_test_table")
