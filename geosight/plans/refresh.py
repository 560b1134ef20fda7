"""One run that brings the whole warehouse up to date with a delivery, and counts what it added."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.plans import warehouse
from geosight.sources.storage import path_exists

REPORT = ("table_name string, rows_read bigint, rows_skipped bigint, rows_added bigint, rows_stored bigint, error string")

#: Load function, and column without which a row is never loaded, of each source table.
LOADS: dict[str, tuple[Callable[[SparkSession, DataFrame, str], DataFrame], str | None]] = {
    "sightings": (warehouse.load_sightings_into, "atk_iv"),
    "spawnpoints": (warehouse.load_spawnpoints_into, None),
    "gym_snapshots": (warehouse.append_gym_raids_into, "raid_spawn_timestamp"),
    "incidents": (warehouse.load_incidents_into, None),
}


def stored_rows(spark: SparkSession, name: str, path: str) -> int:
    if not path_exists(spark, path):
        return 0
    return (warehouse.read_raid_log(spark, path) if name == "gym_snapshots" else spark.read.schema("id string").parquet(path)).count()


def refresh(spark: SparkSession, delivery: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Load the tables of ``delivery`` (by source name) into the warehouse at ``folder``.

    Returns a row per table: rows read, rows that are never loaded, keys
    stored for the first time, rows stored afterwards.  A table that fails
    to load is reported with its ``error`` and doesn't stop the others.
    """
    report = []
    for name, rows in delivery.items():
        load, needed = LOADS[name]
        path = f"{folder}/{name}"
        try:
            before = stored_rows(spark, name, path)
            read, kept = rows.agg(F.count(F.lit(1)), F.count(needed or F.lit(1))).first()
            load(spark, rows, path)
            after = stored_rows(spark, name, path)
            report.append((name, read, read - kept, after - before, after, None))
        except Exception as error:  # whatever stops one table, the others are still loaded
            logging.getLogger(__name__).exception("%s was not loaded", name)
            report.append((name, None, None, None, None, str(error)))
    return spark.createDataFrame(report, REPORT)
