"""Daily totals per area and species: reports for any span of days without another look at the sightings.

Totals are additive (counts and sums), so those of several days add up to the
report of the span.  They are partitioned by day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.operators.geofence import assign_areas
from geosight.operators.species import (
    AREA_REPORT_COLUMNS, COUNTERS, GROUP_KEYS, SHARE_OF_GROUPS, SHARE_OF_TOTAL, add_rates, add_share,
)
from geosight.plans.warehouse import EXPIRE_PARTITION, read_stored_sightings
from geosight.sources.storage import path_exists

EVERYWHERE = "Global"
COUNTS = tuple(name for name, *_ in COUNTERS)
TOTALS = (
    "area_name string, pokemon_id int, form int, count_poke bigint, level_n bigint, level_sum bigint, iv_n bigint, "
    "iv_sum decimal(15,2), lat_sum double, lon_sum double, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", day date"
)


def day_totals(sightings: DataFrame, areas: DataFrame) -> DataFrame:
    """Totals of sightings that have a ``day``, for every area and for all sightings."""
    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("area_name", "day", *GROUP_KEYS).agg(
            F.count(F.lit(1)).alias("count_poke"),
            F.count("level").alias("level_n"), F.sum("level").alias("level_sum"),
            F.count("iv").alias("iv_n"), F.sum("iv").cast("decimal(15,2)").alias("iv_sum"),
            F.sum("lat").alias("lat_sum"), F.sum("lon").alias("lon_sum"),
            *[F.count_if(F.col(source) == value).alias(name) for name, _, source, value in COUNTERS])

    return totals(assign_areas(sightings, areas)).unionByName(totals(sightings.withColumn("area_name", F.lit(EVERYWHERE))))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(TOTALS).parquet(path)
    return stored.select("area_name", "day", *[c for c in stored.columns if c not in ("area_name", "day")])


def update_daily_totals(spark: SparkSession, table: str, areas: DataFrame, path: str) -> DataFrame:
    """Bring the totals at ``path`` up to date with the stored sightings at ``table``; returns them.

    Sightings are only ever added, so a day is behind exactly if its number
    of stored sightings differs from its total.  Only such days are read and
    rewritten.
    """
    stored = read_stored_sightings(spark, table).withColumnRenamed(EXPIRE_PARTITION, "day").where(F.col("day").isNotNull())
    behind = stored.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    if path_exists(spark, path):
        known = read_totals(spark, path).where(F.col("area_name") == EVERYWHERE).groupBy("day").agg(
            F.sum("count_poke").alias("known"))
        behind = behind.join(known, "day", "left").where(~F.col("n").eqNullSafe(F.col("known")))
    days = [r.day for r in behind.select("day").collect()]
    (
        day_totals(stored.where(F.col("day").isin(days)), areas).hint("rebalance", F.col("day"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )
    return read_totals(spark, path)


def span_report(totals: DataFrame, first: date, last: date) -> DataFrame:
    """Species report of every area, and of all sightings, from ``first`` to ``last`` (whole UTC days, both included).

    ``percentage`` is the share of the area's sightings; over all sightings
    it is the count by the number of groups, as in the other reports.
    """
    sums = ("count_poke", "level_n", "level_sum", "iv_n", "iv_sum", "lat_sum", "lon_sum", *COUNTS)
    groups = totals.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("area_name", *GROUP_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums])
    groups = add_rates(groups.withColumns({
        "avg_level": F.try_divide("level_sum", "level_n"), "avg_iv": F.try_divide(F.col("iv_sum").cast("double"), "iv_n"),
        "avg_lat": F.try_divide("lat_sum", "count_poke"), "avg_lon": F.try_divide("lon_sum", "count_poke")}))
    everywhere = F.col("area_name") == EVERYWHERE
    report = add_share(groups.where(~everywhere), ["area_name"], SHARE_OF_TOTAL).unionByName(
        add_share(groups.where(everywhere), ["area_name"], SHARE_OF_GROUPS))
    return report.select("area_name", *AREA_REPORT_COLUMNS)
