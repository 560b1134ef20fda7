"""Gym snapshots and stop incidents: current gym state, raid history and incident summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geosight.config import new_run_dir
from geosight.functions.time import utc_date
from geosight.operators.dedup import first_by_key
from geosight.sources.schemas import RAW_SCHEMAS
from geosight.sources.storage import path_exists
from geosight.sources.tables import read_table

GYM_STATE_COLUMNS = (
    "id", "batch_id", "name", "lat", "lon", "team_id", "last_modified_timestamp", "raid_level", "raid_pokemon_id",
)


def merge_gym_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert snapshot rows into the current gym state keyed by gym id.

    The row with the largest ``batch_id`` wins, so merging batches in any
    order, or one batch twice, gives the same state.  Identical replayed
    rows collapse; the remaining columns break any tie deterministically.
    """
    rows = batch.select(*GYM_STATE_COLUMNS)
    if state is not None:
        rows = state.select(*GYM_STATE_COLUMNS).unionByName(rows)
    order = ["batch_id", "last_modified_timestamp", "team_id", "raid_level", "raid_pokemon_id", "name", "lat", "lon"]
    return first_by_key(rows, "id", order, descending=True).select(*GYM_STATE_COLUMNS)


def read_gym_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the state table at ``table``; empty when nothing is stored."""
    schema = spark.createDataFrame([], RAW_SCHEMAS["gym_snapshots"]).select(*GYM_STATE_COLUMNS).schema
    stored = spark.read.schema(StructType([*schema, StructField("version", LongType())])).parquet(table)
    newest = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == F.lit(newest)).select(*GYM_STATE_COLUMNS)


def upsert_gym_state(spark: SparkSession, batch: DataFrame, table: str, version: int) -> DataFrame:
    """Merge a snapshot batch into the state table, as its version ``version``; returns the new state.

    Versions count up with the deliveries.  Readers of the version before are
    not disturbed, and an older batch that comes late changes no newer row.
    """
    state = read_gym_state(spark, table) if path_exists(spark, table) else None
    merge_gym_state(state, batch).write.mode("errorifexists").parquet(f"{table}/version={version}")
    return read_gym_state(spark, table)


def gym_latest_state(spark: SparkSession, data_dir: str, table: str | None = None, version: int = 1) -> DataFrame:
    """Current state of every gym after merging the delivered snapshots into the state table."""
    table = table or new_run_dir(spark, "gyms") + "/state"
    return upsert_gym_state(spark, read_table(spark, data_dir, "gym_snapshots"), table, version)


def raids(snapshots: DataFrame) -> DataFrame:
    """One row per distinct raid (gym id, raid_spawn_timestamp) across snapshot batches.

    Level, boss and times come from the latest batch showing the raid.
    """
    shown = snapshots.where(F.col("raid_spawn_timestamp").isNotNull())
    latest = F.struct(
        F.col("batch_id"), F.col("raid_level"), F.col("raid_pokemon_id"),
        F.col("raid_battle_timestamp"), F.col("raid_end_timestamp"),
    )
    grouped = shown.groupBy(F.col("id").alias("gym_id"), "raid_spawn_timestamp").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.countDistinct("batch_id").alias("n_snapshots"),
        F.max(latest).alias("latest"),
    )
    return grouped.select(
        "gym_id", "raid_spawn_timestamp",
        F.col("latest.raid_battle_timestamp").alias("raid_battle_timestamp"),
        F.col("latest.raid_end_timestamp").alias("raid_end_timestamp"),
        F.col("latest.raid_level").alias("raid_level"),
        F.col("latest.raid_pokemon_id").alias("raid_pokemon_id"),
        "first_batch", "last_batch", "n_snapshots",
    )


def raid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated gym snapshots turned into one row per distinct raid."""
    return raids(read_table(spark, data_dir, "gym_snapshots"))


def raid_bosses(raid_rows: DataFrame) -> DataFrame:
    """Distinct raids and gyms per (raid_level, raid_pokemon_id); boss 0 is an unhatched egg."""
    return raid_rows.groupBy("raid_level", "raid_pokemon_id").agg(
        F.count(F.lit(1)).alias("n_raids"), F.countDistinct("gym_id").alias("n_gyms")
    )


def raid_boss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raids and gyms per raid level and boss."""
    return raid_bosses(raids(read_table(spark, data_dir, "gym_snapshots")))


def team_runs(snapshots: DataFrame) -> DataFrame:
    """One row per gym and unbroken run of snapshots under the same team (NULL is a team of its own).

    Runs follow ``batch_id``; copies of a snapshot count once.  Name and
    position are those of the run's last snapshot.
    """
    gym = Window.partitionBy("id").orderBy("batch_id")
    before = F.lag(F.struct("batch_id", "team_id")).over(gym)
    rows = snapshots.select("id", "batch_id", "team_id", "name", "lat", "lon", before.alias("before")).withColumns({
        "is_new": F.coalesce(F.col("before.batch_id") != F.col("batch_id"), F.lit(True)),
        "turned": F.col("before").isNull() | ~F.col("before.team_id").eqNullSafe(F.col("team_id")),
    })
    runs = rows.withColumn("run", F.count_if("turned").over(gym)).groupBy("id", "run").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"), F.first("team_id").alias("team_id"),
        F.count_if("is_new").alias("n_snapshots"), F.max_by(F.struct("name", "lat", "lon"), "batch_id").alias("last"))
    current = F.col("run") == F.max("run").over(Window.partitionBy("id"))
    return runs.select(F.col("id").alias("gym_id"), "first_batch", "last_batch", "team_id", "n_snapshots",
                       current.alias("is_current"), "last.name", "last.lat", "last.lon")


def gym_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which team held each gym from when to when."""
    return team_runs(read_table(spark, data_dir, "gym_snapshots"))


def first_incidents(incidents: DataFrame) -> DataFrame:
    """One row per incident id: the copy with the smallest ``updated``."""
    return first_by_key(incidents, "id", ["updated", "expiration", "start"])


def incident_days(incidents: DataFrame) -> DataFrame:
    """Per (display_type, UTC day of start): incidents, distinct stops, mean duration."""
    return first_incidents(incidents).groupBy("display_type", utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.countDistinct("pokestop_id").alias("n_stops"),
        F.avg(F.col("expiration") - F.col("start")).alias("avg_duration_sec"),
    )


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts, stops and mean duration per display type."""
    return incident_days(read_table(spark, data_dir, "incidents"))
