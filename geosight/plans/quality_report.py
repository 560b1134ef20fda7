"""Defect counts of the raw sightings extract that the load has to handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.functions.quality import is_json_object
from geosight.sources.tables import read_table

CHECKS = (
    "rows", "distinct_ids", "duplicate_rows", "conflicting_ids", "missing_encounter", "partial_iv",
    "null_expire", "bad_pvp", "orphan_spawn", "late",
)


def _long(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.unpivot([], names, "check", "n").select("check", F.col("n").cast("bigint").alias("n"))


def quality_checks(raw: DataFrame, spawnpoints: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """(check, n) for every defect check; each check appears, 0 when nothing meets it.

    Three passes, all aggregates: per-row checks in one scan; exact copies
    and conflicting ids from distinct rows grouped by id; orphan spawn ids
    from sighting counts per spawn_id anti-joined to spawn point ids.

    Distinct rows are found by (id, two independent 64-bit row hashes)
    rather than by the rows themselves, so the shuffle carries a few numbers
    per row instead of the wide JSON column; two different rows of one id
    would have to agree on 128 hash bits to be confused.
    """
    scan = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("atk_iv").isNull()).alias("missing_encounter"),
        F.count_if(F.col("atk_iv").isNotNull() & (F.col("def_iv").isNull() | F.col("sta_iv").isNull())).alias("partial_iv"),
        F.count_if(F.col("expire_timestamp").isNull()).alias("null_expire"),
        F.count_if(F.col("pvp").isNotNull() & ~is_json_object("pvp")).alias("bad_pvp"),
        F.count_if(F.col("updated") > F.col("expire_timestamp") + F.lit(late_after_s)).alias("late"),
    )
    # The hash skips NULLs, so their places are hashed too.
    cols = [F.col(c) for c in raw.columns] + [F.col(c).isNull() for c in raw.columns]
    row_key = [F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("geosight"), *cols).alias("h2")]
    distinct_rows = raw.groupBy("id", *row_key).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("id").agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("copies"))
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.sum("copies") - F.sum("variants")).alias("duplicate_rows"),
        F.count_if(F.col("variants") >= 2).alias("conflicting_ids"),
    )
    per_spawn = raw.where(F.col("spawn_id").isNotNull()).groupBy("spawn_id").agg(F.count(F.lit(1)).alias("n"))
    known = spawnpoints.select(F.col("id").alias("spawn_id")).distinct()
    orphans = per_spawn.join(known, "spawn_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_spawn")
    )
    out = (
        _long(scan, ["rows", "missing_encounter", "partial_iv", "null_expire", "bad_pvp", "late"])
        .unionByName(_long(ids, ["distinct_ids", "duplicate_rows", "conflicting_ids"]))
        .unionByName(_long(orphans, ["orphan_spawn"]))
    )
    return out.select("check", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def sightings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defects of the raw sightings extract."""
    return quality_checks(read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "spawnpoints"))
