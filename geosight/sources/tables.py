"""Readers for the raw extracts, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosight.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``sightings``, ``spawnpoints``, ...) from ``data_dir``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geofence_areas")
