"""Raid log fed by numbered deliveries: further parts of a batch add gyms, corrected batches replace it.

Every delivery is stored as it came, below its number, and the log is put
together on reading.  So the order of arrival doesn't matter, and a delivery
sent again is recognised by its number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.operators.dedup import first_by_key
from geosight.plans.warehouse import GYM_LOG_COLUMNS
from geosight.sources.schemas import RAW_SCHEMAS
from geosight.sources.storage import path_exists

NOTES = "delivery int, corrects bigint"


def store_raid_delivery(spark: SparkSession, snapshots: DataFrame, log: str, delivery: int,
                        corrects: Sequence[int] = ()) -> DataFrame:
    """Store delivery number ``delivery`` in the raid log at ``log``; returns the log.

    ``corrects`` names the batches that the delivery holds anew and whole,
    also if it lists no gym of them; its other batches are further parts.  A
    number that is already stored changes nothing.
    """
    notes = f"{log}/deliveries"
    if not path_exists(spark, f"{notes}/{delivery}/_SUCCESS"):
        rows = snapshots.where(F.col("raid_spawn_timestamp").isNotNull()).select(*GYM_LOG_COLUMNS)
        (
            rows.dropDuplicates(["id", "batch_id"]).withColumn("delivery", F.lit(delivery))
            .hint("rebalance", F.col("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("delivery", "batch_id").parquet(f"{log}/rows")
        )
        # Noted last: a delivery that stopped half-way is stored again.
        noted = spark.createDataFrame([(delivery, b) for b in corrects] or [(delivery, None)], NOTES)
        noted.coalesce(1).write.mode("overwrite").parquet(f"{notes}/{delivery}")
    return read_corrected_log(spark, log)


def read_corrected_log(spark: SparkSession, log: str) -> DataFrame:
    """One row per gym and batch, with the ``delivery`` it comes from.

    A batch consists of its last correction and the parts after it; of a gym
    that several of them list, the first row stays.
    """
    rows = spark.read.schema(f"{RAW_SCHEMAS['gym_snapshots']}, delivery int").parquet(f"{log}/rows")
    notes = spark.read.schema(NOTES).option("recursiveFileLookup", True).parquet(f"{log}/deliveries")
    corrections = notes.where(F.col("corrects").isNotNull()).groupBy(F.col("corrects").alias("batch_id")).agg(
        F.max("delivery").alias("since"))
    complete = rows.join(notes.select("delivery").distinct(), "delivery", "left_semi")
    current = complete.join(corrections, "batch_id", "left").where(F.col("delivery") >= F.coalesce("since", "delivery"))
    return first_by_key(current, ["id", "batch_id"], ["delivery"]).select(*GYM_LOG_COLUMNS, "delivery")
