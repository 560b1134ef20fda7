"""Warehouse loads: insert-if-absent copies of the raw extracts into Parquet tables.

Each load keeps one row per key (the first copy by ``updated``), drops keys
already stored (an anti join with the table's bucketed keys) and appends the
rest, so replaying a load, or loading a superset, adds only new keys.  The
sightings table is partitioned by UTC expiry date so time-window reports
prune files; the raid log is partitioned by extraction batch so a replayed
batch replaces exactly its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geosight.config import DEFAULT_WINDOW, EVENT, EventWindow, new_run_dir
from geosight.functions.quality import rank_one_flags
from geosight.functions.time import period_filter, utc_date
from geosight.operators.dedup import first_by_key
from geosight.plans.sightings import WAREHOUSE_COLUMNS, loaded_sightings, tie_hash
from geosight.sources.keys import KeyTable
from geosight.sources.schemas import FLAG_COLUMNS, RAW_SCHEMAS
from geosight.sources.storage import list_names, path_exists
from geosight.sources.tables import read_table

SPAWNPOINT_COLUMNS = ("id", "lat", "lon", "updated", "last_seen", "despawn_sec")
INCIDENT_COLUMNS = ("id", "pokestop_id", "start", "expiration", "display_type", "style", "character", "updated")
GYM_LOG_COLUMNS = (
    "id", "lat", "lon", "name", "url", "last_modified_timestamp", "guarding_pokemon_id", "team_id",
    "sponsor_id", "partner_id", "first_seen_timestamp", "raid_spawn_timestamp", "raid_battle_timestamp",
    "raid_end_timestamp", "raid_pokemon_id", "raid_pokemon_form", "raid_level", "ex_raid_eligible",
    "raid_pokemon_gender", "raid_pokemon_costume", "raid_pokemon_evolution", "ar_scan_eligible", "batch_id",
)

EXPIRE_PARTITION = "expire_date"


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Bring the rows of an expiry day together in tasks of even size: quiet days share one, busy days are split."""
    return df.hint("rebalance", F.col(EXPIRE_PARTITION))


def _insert_if_absent(spark: SparkSession, arrivals: DataFrame, incoming: DataFrame, table: str, key: str,
                      partition_by: Sequence[str] = (), layout=None) -> None:
    """Append rows whose key is not yet in the Parquet table at ``table``.

    ``incoming`` has one row for each key of ``arrivals``.  One load at a time
    may write a table; one that stopped half-way is noticed by the next.
    """
    keys = KeyTable(spark, table, key, incoming.schema[key].dataType.simpleString())
    fresh, new_keys = keys.absent(incoming), keys.absent(arrivals.select(key).distinct())
    load = keys.start_load()
    if layout is not None:
        fresh = layout(fresh)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)
    keys.add(new_keys, load)
    keys.end_load(load)


def read_stored(spark: SparkSession, table: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(*columns)


def load_sightings_into(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Insert-if-absent load of raw sightings into the warehouse table at ``table``."""
    incoming = loaded_sightings(raw).withColumn(EXPIRE_PARTITION, utc_date("expire_timestamp"))
    arrivals = raw.where(F.col("atk_iv").isNotNull())
    _insert_if_absent(spark, arrivals, incoming, table, "id", [EXPIRE_PARTITION], cluster_by_day)
    return read_stored(spark, table, WAREHOUSE_COLUMNS, incoming.schema)


def read_stored_sightings(spark: SparkSession, table: str) -> DataFrame:
    """The whole sightings table with the UTC date of expiry, by which it is partitioned."""
    rows = loaded_sightings(spark.createDataFrame([], RAW_SCHEMAS["sightings"]))
    schema = rows.withColumn(EXPIRE_PARTITION, utc_date("expire_timestamp")).schema
    return spark.read.schema(schema).parquet(table)


def read_warehouse_period(spark: SparkSession, table: str, period: str,
                          window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """Stored sightings of one period, pruned to the expiry-date partitions that can hold them.

    The event period also bounds ``expire_date`` so only the event's daily
    partitions are listed and read; the expiry predicate itself is pushed to
    the Parquet reader as min/max statistics filters.
    """
    stored = spark.read.parquet(table)
    rows = stored.where(period_filter(period, "expire_timestamp", window))
    if period == EVENT:
        first = datetime.fromtimestamp(window.start, timezone.utc).date().isoformat()
        last = datetime.fromtimestamp(window.end, timezone.utc).date().isoformat()
        rows = rows.where(F.col(EXPIRE_PARTITION).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return rows.select(*WAREHOUSE_COLUMNS)


def load_sightings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load encountered sightings, one per id, with quality score and league flags."""
    table = table or new_run_dir(spark, "sightings") + "/sightings"
    return load_sightings_into(spark, read_table(spark, data_dir, "sightings"), table)


def load_spawnpoints_into(spark: SparkSession, spawnpoints: DataFrame, table: str) -> DataFrame:
    incoming = first_by_key(spawnpoints.select(*SPAWNPOINT_COLUMNS), "id",
                            ["updated", "last_seen", "lat", "lon", "despawn_sec"])
    _insert_if_absent(spark, spawnpoints, incoming, table, "id")
    return read_stored(spark, table, SPAWNPOINT_COLUMNS, incoming.schema)


def load_spawnpoints(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Copy spawn points insert-if-absent: the first stored row of each id wins."""
    table = table or new_run_dir(spark, "spawnpoints") + "/spawnpoints"
    return load_spawnpoints_into(spark, read_table(spark, data_dir, "spawnpoints"), table)


def load_incidents_into(spark: SparkSession, incidents: DataFrame, table: str) -> DataFrame:
    incoming = first_by_key(incidents.select(*INCIDENT_COLUMNS), "id", ["updated", "expiration", "start"])
    _insert_if_absent(spark, incidents, incoming, table, "id")
    return read_stored(spark, table, INCIDENT_COLUMNS, incoming.schema)


def load_incidents(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Copy stop incidents insert-if-absent by incident id."""
    table = table or new_run_dir(spark, "incidents") + "/incidents"
    return load_incidents_into(spark, read_table(spark, data_dir, "incidents"), table)


def append_gym_raids_into(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Bring the raid log up to date with snapshot rows, which may be a whole batch or a part of one.

    What a snapshot says about a gym replaces what the log had of that gym
    and batch, also when the gym no longer shows a raid; other gyms of the
    batch stay.  Only the ``batch_id`` partitions present in ``snapshots`` are
    rewritten.  Each holds one row without a gym, so that a batch left
    without raids still replaces its earlier rows.
    """
    seen = snapshots.select(*GYM_LOG_COLUMNS).dropDuplicates(["id", "batch_id"])
    rows = seen.where(F.col("raid_spawn_timestamp").isNotNull())
    batches = seen.select("batch_id").distinct()
    if path_exists(spark, table):
        stored = read_raid_log(spark, table).join(batches, "batch_id", "left_semi")
        rows = rows.unionByName(stored.join(seen.select("id", "batch_id"), ["id", "batch_id"], "left_anti"))
    rows = rows.unionByName(batches, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )
    return read_raid_log(spark, table)


def read_raid_log(spark: SparkSession, table: str) -> DataFrame:
    """The raid log with its declared types (the partition column would otherwise be inferred)."""
    stored = spark.read.schema(RAW_SCHEMAS["gym_snapshots"]).parquet(table)
    return stored.where(F.col("raid_spawn_timestamp").isNotNull()).select(*GYM_LOG_COLUMNS)


def append_gym_raids(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Raid log of gym snapshots, one partition per extraction batch."""
    table = table or new_run_dir(spark, "raids") + "/raid_log"
    return append_gym_raids_into(spark, read_table(spark, data_dir, "gym_snapshots"), table)


def _done_ranges(spark: SparkSession, progress: str) -> set[str]:
    if not path_exists(spark, progress):
        return set()
    return {r["range"] for r in spark.read.schema("range string").json(progress).collect()}


def _day() -> Column:
    return F.coalesce(utc_date("expire_timestamp").cast("string"), F.lit("null"))


def _write_ranges(rows: DataFrame, table: str) -> None:
    """Replace the partitions of the expiry days that ``rows`` fall in."""
    (
        cluster_by_day(rows).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EXPIRE_PARTITION)
        .parquet(table)
    )


def moved_ids(staged: DataFrame) -> DataFrame:
    """(id, kept_day) of the few ids whose copies expire on different days, with the day of the copy that is kept."""
    return (
        staged.groupBy("id")
        .agg(F.min_by("day", F.struct("updated", tie_hash())).alias("kept_day"),
             F.min("day").alias("first"), F.max("day").alias("last"))
        .where(F.col("first") != F.col("last")).select("id", "kept_day")
    )


def stage_by_day(raw: DataFrame, staging: str) -> DataFrame:
    """The encountered rows of the extract, laid out by expiry day ("null": no expiry) in one pass."""
    spark, columns = raw.sparkSession, raw.columns
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        rows = raw.where(F.col("atk_iv").isNotNull()).withColumn("day", _day())
        rows.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(staging)
    return spark.read.schema(StructType([*raw.schema, StructField("day", StringType())])).parquet(staging).select(*columns, "day")


def backfill_sightings_into(spark: SparkSession, raw: DataFrame, table: str, progress: str,
                            staging: str, ranges_per_job: int = 8) -> DataFrame:
    """Resumable load of sightings in ranges of UTC expiry day, plus one range for NULL expiry.

    The extract is read once and laid out by day below ``staging``; each
    range then reads only its own files.  Ids whose copies fall in different
    days are looked up beforehand, over narrow columns, with the day that
    keeps them.  Ranges are written ``ranges_per_job`` at a time, each write
    overwriting only the partitions of its ranges, and are recorded as done
    only after that write commits; a rerun skips done ranges and redoes
    interrupted ones.  Returns the table.
    """
    staged = stage_by_day(raw, f"{staging}/extract")
    if not path_exists(spark, f"{staging}/moved/_SUCCESS"):
        moved_ids(staged).write.mode("overwrite").parquet(f"{staging}/moved")
    moved = spark.read.schema("id string, kept_day string").parquet(f"{staging}/moved")
    done = _done_ranges(spark, progress)
    days = [n.split("=")[1] for n in list_names(spark, f"{staging}/extract") if n.startswith("day=")]
    todo = [d for d in sorted(days) if d not in done]
    for start in range(0, len(todo), max(1, ranges_per_job)):
        chunk = todo[start:start + ranges_per_job]
        # The first copy within these days is the first of all, if that one expires in them.
        rows = loaded_sightings(staged.where(F.col("day").isin(chunk))).join(moved, "id", "left").where(
            F.coalesce(F.col("kept_day") == _day(), F.lit(True)))
        _write_ranges(rows.select(*WAREHOUSE_COLUMNS, utc_date("expire_timestamp").alias(EXPIRE_PARTITION)), table)
        spark.createDataFrame([(d,) for d in chunk], "range string").coalesce(1).write.mode("append").json(progress)
    stored = loaded_sightings(raw).withColumn(EXPIRE_PARTITION, utc_date("expire_timestamp"))
    if not path_exists(spark, table):
        return stored.select(*WAREHOUSE_COLUMNS).limit(0)
    return read_stored(spark, table, WAREHOUSE_COLUMNS, stored.schema)


def backfill_sightings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Backfill the sightings warehouse day by day, resumable after a stop."""
    run_dir = run_dir or new_run_dir(spark, "backfill")
    return backfill_sightings_into(
        spark, read_table(spark, data_dir, "sightings"), f"{run_dir}/sightings", f"{run_dir}/progress",
        f"{run_dir}/staging",
    )


def add_pvp_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Add any missing ``{league}_rank_1 INT`` column to a catalog table; report (column_name, added).

    Existing rows read NULL in the new columns; no data file is rewritten.
    """
    present = {c.name.lower() for c in spark.catalog.listColumns(table_name)}
    missing = [c for c in FLAG_COLUMNS if c.lower() not in present]
    if missing:
        spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({', '.join(f'{c} INT' for c in missing)})")
    return spark.createDataFrame([(c, c in missing) for c in FLAG_COLUMNS], "column_name string, added boolean")


def update_pvp_flags(stored: DataFrame, out: str) -> DataFrame:
    """Recompute the three league flags of every stored sighting and write the table to ``out``.

    Parquet files are immutable, so the updated table goes to a new location;
    all other columns are copied unchanged.
    """
    flags = rank_one_flags("pvp")
    updated = stored.withColumns(flags)
    updated.write.mode("overwrite").parquet(out)
    return stored.sparkSession.read.parquet(out)
