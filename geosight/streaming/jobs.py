"""Streaming jobs: incremental ingest of sightings, incidents and raids, and running reports.

Every job reads a raw extract with ``readStream`` (new files as they land),
processes micro-batches through an idempotent ``foreachBatch`` sink and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off.  The ``run_*`` helpers drain what is available (``availableNow``) and
return the resulting table; a deployment would use a processing-time trigger
instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from geosight.config import DEFAULT_WINDOW, EventWindow, new_run_dir
from geosight.functions.quality import iv_score, rank_one_flags
from geosight.functions.time import period_of
from geosight.operators.surge import long_metrics, metrics_by_hour
from geosight.plans.sightings import COPY_ORDER, REPORT_COLUMNS, WAREHOUSE_COLUMNS, tie_hash
from geosight.plans.species_reports import area_groups, finished_area_stats
from geosight.plans.warehouse import INCIDENT_COLUMNS, append_gym_raids_into, read_raid_log
from geosight.sources.schemas import RAW_SCHEMAS
from geosight.sources.storage import is_directory, path_exists
from geosight.sources.tables import read_areas, table_path
from geosight.streaming.sinks import InsertIfAbsent, read_batches, with_batch


def raw_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None,
               file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of raw extract ``table`` landing in ``folder``.

    ``file_pattern`` (a glob on file names) picks the extract's files when
    the folder holds other files too.
    """
    reader: DataStreamReader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def extract_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """(folder, file pattern) to stream raw table ``table`` of ``data_dir``.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is picked out of ``data_dir`` by its file name.
    """
    path = table_path(data_dir, table)
    if is_directory(spark, path):
        return path, None
    return data_dir.rstrip("/"), f"{table}.parquet"


def drain(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    """Process everything available through ``sink`` and stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def enrich_sightings(batch: DataFrame, window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """Encountered raw rows with quality score, league flags and period."""
    return batch.where(F.col("atk_iv").isNotNull()).withColumns(
        {"iv": iv_score(), **rank_one_flags("pvp"), "period": period_of("expire_timestamp", window),
         "_tie": tie_hash()}
    )


def sightings_sink(table: str, columns: Sequence[str] = (), look_up: bool = True) -> InsertIfAbsent:
    """Sink for raw sightings that stores ``columns`` (by default all) of the first copy of each id."""
    def prepare(batch: DataFrame) -> DataFrame:
        rows = enrich_sightings(batch)
        return rows.select("id", *COPY_ORDER, *columns) if columns else rows

    return InsertIfAbsent(table, "id", COPY_ORDER, prepare, look_up)


def run_sightings_ingest(spark: SparkSession, source: str, run_dir: str,
                         max_files_per_trigger: int | None = None, file_pattern: str | None = None,
                         remember: str | None = None) -> DataFrame:
    """Ingest sightings insert-if-absent by id; returns the warehouse table.

    By default rows are loaded however late they come, and looked up among
    all stored ids.  ``remember`` (such as "3 days") bounds that memory for
    endless streams: an id is forgotten so long after its first copy, by the
    time of update, and rows that are later than that are left out.  Where
    copies arrive together, any one of them is kept.  Keep to one choice for
    the life of a table.
    """
    table = f"{run_dir}/sightings"
    stream = raw_stream(spark, source, "sightings", max_files_per_trigger, file_pattern)
    if remember:
        stream = (
            stream.where(F.col("atk_iv").isNotNull())
            .withColumn("_time", F.timestamp_seconds("updated")).withWatermark("_time", remember)
            .dropDuplicatesWithinWatermark(["id"]).drop("_time")
        )
    drain(stream, sightings_sink(table, look_up=not remember), f"{run_dir}/_checkpoint")
    schema = enrich_sightings(spark.createDataFrame([], RAW_SCHEMAS["sightings"])).schema
    return read_batches(spark, table, schema).select(*WAREHOUSE_COLUMNS)


def stream_ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sightings extract into the warehouse, insert-if-absent by id."""
    folder, pattern = extract_source(spark, data_dir, "sightings")
    return run_sightings_ingest(spark, folder, new_run_dir(spark, "stream-sightings"), file_pattern=pattern)


def run_incident_ingest(spark: SparkSession, source: str, run_dir: str,
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Ingest stop incidents insert-if-absent by id; returns the incident table."""
    table = f"{run_dir}/incidents"
    sink = InsertIfAbsent(table, "id", ["updated", "expiration", "start"], lambda b: b)
    drain(raw_stream(spark, source, "incidents", max_files_per_trigger, file_pattern), sink, f"{run_dir}/_checkpoint")
    schema = spark.createDataFrame([], RAW_SCHEMAS["incidents"]).schema
    return read_batches(spark, table, schema).select(*INCIDENT_COLUMNS)


def stream_incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stop incidents into the warehouse, insert-if-absent by incident id."""
    folder, pattern = extract_source(spark, data_dir, "incidents")
    return run_incident_ingest(spark, folder, new_run_dir(spark, "stream-incidents"), file_pattern=pattern)


def run_gym_raid_log(spark: SparkSession, source: str, run_dir: str,
                     max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Append raid rows of each arriving snapshot batch to the raid log (one partition per batch_id).

    A batch may arrive in several files, and again later: each gym keeps what
    the last file said about it.
    """
    table = f"{run_dir}/raid_log"

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_gym_raids_into(batch.sparkSession, batch, table)

    drain(raw_stream(spark, source, "gym_snapshots", max_files_per_trigger, file_pattern), sink, f"{run_dir}/_checkpoint")
    return read_raid_log(spark, table)


def stream_gym_raid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gym snapshot batches with raids into the raid log."""
    folder, pattern = extract_source(spark, data_dir, "gym_snapshots")
    return run_gym_raid_log(spark, folder, new_run_dir(spark, "stream-raids"), file_pattern=pattern)


def follow(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Stream the rows that an ingest stream stores in ``table``."""
    return spark.readStream.schema(with_batch(schema)).parquet(table)


def run_report_stream(spark: SparkSession, source: str, run_dir: str, groups: Callable[[DataFrame], DataFrame],
                      finish: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Keep a report current over the first copies of all sightings; returns the latest report.

    One stream stores the first copies.  A second one follows them with the
    aggregation ``groups``, whose state has one row per group, and saves the
    whole report, completed by ``finish``, after every micro-batch.
    """
    seen, report_path = f"{run_dir}/seen", f"{run_dir}/report"
    sink = sightings_sink(seen, ("period", *REPORT_COLUMNS))
    drain(raw_stream(spark, source, "sightings", max_files_per_trigger, file_pattern), sink, f"{run_dir}/_checkpoint")

    def publish(totals: DataFrame, batch_id: int) -> None:
        finish(totals).write.mode("overwrite").parquet(report_path)

    schema = sink.prepare(spark.createDataFrame([], RAW_SCHEMAS["sightings"])).schema
    drain(groups(follow(spark, seen, schema)), publish, f"{run_dir}/_report_checkpoint", "complete")
    stored = finish(groups(spark.createDataFrame([], schema)))
    return spark.read.schema(stored.schema).parquet(report_path) if path_exists(spark, report_path) else stored


def run_area_stats_stream(spark: SparkSession, source: str, areas: DataFrame, run_dir: str,
                          max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Keep area species statistics of both periods current; returns the latest report."""
    return run_report_stream(spark, source, run_dir, lambda rows: area_groups(rows, areas), finished_area_stats,
                             max_files_per_trigger, file_pattern)


def stream_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area species statistics of both periods, kept current over the sightings stream."""
    folder, pattern = extract_source(spark, data_dir, "sightings")
    return run_area_stats_stream(spark, folder, read_areas(spark, data_dir), new_run_dir(spark, "stream-areas"),
                                 file_pattern=pattern)


def run_surge_stream(spark: SparkSession, source: str, run_dir: str,
                     max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Keep hour-of-day counts of all metrics and periods current; returns the latest counts."""
    return run_report_stream(
        spark, source, run_dir, lambda rows: metrics_by_hour(rows.where(F.col("period").isNotNull())), long_metrics,
        max_files_per_trigger, file_pattern)


def stream_surge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day surge counts of all metrics and periods over the sightings stream."""
    folder, pattern = extract_source(spark, data_dir, "sightings")
    return run_surge_stream(spark, folder, new_run_dir(spark, "stream-surge"), file_pattern=pattern)
