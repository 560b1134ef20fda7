"""Stored keys: no shuffle of what is stored, late ids with another expiry, and loads that stopped half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geosight.plans import warehouse
from geosight.sources.keys import KeyTable
from geosight.sources.tables import read_table


@pytest.fixture()
def no_broadcast(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def ids(spark, first: int, last: int):
    return spark.range(first, last).select(F.col("id").cast("string").alias("id"))


def test_stored_keys_are_not_shuffled(spark, scratch, no_broadcast):
    table = f"{scratch}/t"
    ids(spark, 0, 100).write.parquet(table)
    keys = KeyTable(spark, table, "id")
    absent = keys.absent(ids(spark, 90, 120).distinct())
    plan = absent._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("SortMergeJoin"):].split("\n")
    scan = next(i for i, line in enumerate(stored_side) if "Bucketed: true" in line)
    depth = stored_side[scan].index("FileScan")
    above = [line for line in stored_side[:scan] if ":" not in line[:depth] and "Exchange" in line]
    assert not above and plan.count("Exchange") == 1
    assert absent.count() == 20


def test_keys_of_one_load_can_be_left_out(spark, scratch):
    keys = KeyTable(spark, f"{scratch}/t", "id")
    keys.add(ids(spark, 0, 10), 0)
    keys.add(ids(spark, 10, 15), 1)
    again = KeyTable(spark, f"{scratch}/t", "id", buckets=3)
    assert again.absent(ids(spark, 0, 20)).count() == 5
    assert again.absent(ids(spark, 0, 20), but_load=1).count() == 10


def test_load_that_stopped_before_its_keys_were_stored(spark, sf001, scratch):
    table = f"{scratch}/sightings"
    raw = read_table(spark, sf001, "sightings").where("atk_iv IS NOT NULL")
    half = raw.where(F.col("pokemon_id") % 2 == 0)
    warehouse.load_sightings_into(spark, half.where("pokemon_id % 4 = 0"), table)
    keys = KeyTable(spark, table, "id")
    # The next load stores its rows and stops.
    keys.start_load()
    rows = warehouse.loaded_sightings(half.where("pokemon_id % 4 <> 0")).withColumn(
        warehouse.EXPIRE_PARTITION, F.current_date())
    keys.absent(rows).write.mode("append").partitionBy(warehouse.EXPIRE_PARTITION).parquet(table)
    stored = warehouse.load_sightings_into(spark, raw, table)
    assert stored.count() == stored.select("id").distinct().count() == raw.select("id").distinct().count()


def test_late_copy_with_another_expiry_is_found(spark, sf001, scratch):
    table = f"{scratch}/sightings"
    raw = read_table(spark, sf001, "sightings").where("atk_iv IS NOT NULL AND expire_timestamp IS NOT NULL").limit(200)
    first = warehouse.load_sightings_into(spark, raw, table).count()
    moved = raw.withColumn("expire_timestamp", F.col("expire_timestamp") + 5 * 86400)
    assert warehouse.load_sightings_into(spark, moved, table).count() == first
