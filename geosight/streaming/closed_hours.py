"""Sightings of every area and hour, published once the hour is complete.

An hour stays open for one more hour of updates.  Spark's state remembers ids
of open hours only, and the watermark (the latest update seen) closes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import new_run_dir
from geosight.functions.quality import iv_score
from geosight.operators.geofence import assign_areas
from geosight.sources.storage import path_exists
from geosight.sources.tables import read_areas
from geosight.streaming.jobs import drain, extract_source, raw_stream
from geosight.streaming.sinks import BATCH_COLUMN, read_batches, write_batch_partition

HOUR, GRACE = 3600, 3600
PUBLISHED = "area_name string, hour_start bigint, n_sightings bigint, n_iv100 bigint"


def with_closing(rows: DataFrame) -> DataFrame:
    """Encountered rows with ``closes``, the second from which on their hour of expiry takes no more updates."""
    hour = F.col("expire_timestamp") - F.pmod("expire_timestamp", F.lit(HOUR))
    return rows.where(F.col("atk_iv").isNotNull() & F.col("expire_timestamp").isNotNull()).withColumn(
        "closes", hour + HOUR + GRACE)


def closed_hours(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """(area_name, hour_start, n_sightings, n_iv100) of a stream of raw sightings in order of update."""
    def timed(df: DataFrame, second: str) -> DataFrame:
        return df.withColumn("time", F.timestamp_seconds(second)).withWatermark("time", "0 seconds")

    on_time = with_closing(rows).where(F.col("updated") < F.col("closes"))
    kinds = F.array_compact(F.array(F.lit("seen"), F.when(iv_score() == 100, F.lit("perfect"))))
    events = timed(assign_areas(on_time, areas).select("area_name", "id", F.explode(kinds).alias("kind"), "closes"), "closes")
    # Every row moves the clock, also one that doesn't count; none of these rows goes further.
    clock = timed(rows.select(F.lit("").alias("area_name"), "id", F.lit("").alias("kind"), F.col("updated").alias("closes")),
                  "closes").where(F.col("time") < F.timestamp_seconds(F.lit(0)))
    distinct = events.unionByName(clock).drop("closes").dropDuplicates(["area_name", "id", "kind", "time"])
    return distinct.groupBy("area_name", "time").agg(
        F.count_if(F.col("kind") == "seen").alias("n_sightings"), F.count_if(F.col("kind") == "perfect").alias("n_iv100"),
    ).select("area_name", (F.unix_seconds("time") - HOUR - GRACE).alias("hour_start"), "n_sightings", "n_iv100")


def run_closed_hours(spark: SparkSession, source: str, areas: DataFrame, run_dir: str,
                     max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Publish closed hours below ``run_dir``/hours and late rows below ``run_dir``/late; returns the hours."""
    rows = raw_stream(spark, source, "sightings", max_files_per_trigger, file_pattern)

    def store(name: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            if not path_exists(batch.sparkSession, f"{run_dir}/{name}/{BATCH_COLUMN}={batch_id}"):
                write_batch_partition(batch, f"{run_dir}/{name}", batch_id)
        return sink

    drain(closed_hours(rows, areas), store("hours"), f"{run_dir}/_hours_checkpoint")
    late = with_closing(rows).where(F.col("updated") >= F.col("closes")).drop("closes")
    drain(late, store("late"), f"{run_dir}/_late_checkpoint")
    schema = spark.createDataFrame([], PUBLISHED).schema
    return read_batches(spark, f"{run_dir}/hours", schema).select(*schema.names)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of every area and complete hour, over the stream of raw sightings."""
    folder, pattern = extract_source(spark, data_dir, "sightings")
    return run_closed_hours(spark, folder, read_areas(spark, data_dir), new_run_dir(spark, "closed-hours"),
                            file_pattern=pattern)
