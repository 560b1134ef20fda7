"""Report sinks and readers: species and surge reports as partitioned CSV datasets.

A report set is one folder per report kind, partitioned by its keys
(``period`` and ``area_name`` for species reports, ``metric`` and ``period``
for surge series), so a reader picks one report by partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.operators.species import AREA_REPORT_COLUMNS, GLOBAL_REPORT_COLUMNS

AREA_REPORT_SCHEMA = (
    "pokemon_id int, form int, count_poke bigint, percentage double, avg_level double, avg_iv double, "
    "avg_lat double, avg_lon double, iv_100 bigint, iv100_percentage double, iv_0 bigint, "
    "iv0_percentage double, shinies bigint, shiny_odds double, little_top_1 bigint, "
    "little_top1_percentage double, great_top_1 bigint, great_top1_percentage double, "
    "ultra_top_1 bigint, ultra_top1_percentage double"
)
GLOBAL_REPORT_SCHEMA = ", ".join(
    f for f in AREA_REPORT_SCHEMA.split(", ") if f.split()[0] in GLOBAL_REPORT_COLUMNS
)
SURGE_SCHEMA = "hourly_date int, n bigint"


def write_partitioned_csv(df: DataFrame, path: str, keys: Sequence[str], order: Sequence,
                          keep_others: bool = False) -> None:
    """Overwrite ``path`` with one CSV file per key combination, rows sorted by ``order``.

    With ``keep_others``, reports under other keys stay as they are.
    """
    (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("header", True)
        .partitionBy(*keys)
        .csv(path)
    )


def write_species_reports(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Species reports sorted by count (descending), then species and form."""
    write_partitioned_csv(df, path, keys, [F.col("count_poke").desc(), "pokemon_id", "form"])


def write_surge_reports(df: DataFrame, path: str, keep_others: bool = False) -> None:
    """Surge series (metric, period, hourly_date, n), one file per (metric, period), by hour."""
    write_partitioned_csv(df, path, ["metric", "period"], ["hourly_date"], keep_others)


def read_species_report(spark: SparkSession, path: str, period: str, area_name: str | None = None) -> DataFrame:
    """Load one stored species report; ``area_name=None`` reads a global report."""
    schema = (AREA_REPORT_SCHEMA if area_name is not None else GLOBAL_REPORT_SCHEMA)
    keys = "period string" + (", area_name string" if area_name is not None else "")
    df = spark.read.schema(f"{schema}, {keys}").option("header", True).csv(path)
    df = df.where(F.col("period") == period)
    if area_name is not None:
        df = df.where(F.col("area_name") == area_name)
    cols = AREA_REPORT_COLUMNS if area_name is not None else GLOBAL_REPORT_COLUMNS
    return df.select(*cols)


def read_surge_report(spark: SparkSession, path: str, metric: str, period: str) -> DataFrame:
    """Load one stored surge series as (hourly_date, <metric>)."""
    df = spark.read.schema(f"{SURGE_SCHEMA}, metric string, period string").option("header", True).csv(path)
    return df.where((F.col("metric") == metric) & (F.col("period") == period)).select(
        "hourly_date", F.col("n").alias(metric)
    )
