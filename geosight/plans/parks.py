"""Likely nests in parks: the species that most exceeds its usual share of sightings within a park."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import EVENT
from geosight.functions.time import period_filter
from geosight.operators.geofence import assign_rings
from geosight.plans.sightings import load_from
from geosight.sources.storage import written_once
from geosight.sources.tables import read_table


def usable_parks(parks: DataFrame) -> DataFrame:
    """Parks whose ring is closed and has four or more vertices with finite coordinates, with their boxes."""
    def finite(c: F.Column) -> F.Column:
        return F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN sorts above infinity

    first, last = F.get("ring", F.lit(0)), F.try_element_at("ring", F.lit(-1))
    usable = (
        (F.size("ring") >= 4) & F.forall("ring", lambda v: finite(v["lat"]) & finite(v["lon"]))
        & (first["lat"] == last["lat"]) & (first["lon"] == last["lon"])
    )
    return parks.where(usable).select("park_id", "name", "ring", *[
        pick(F.col(f"ring.{c}")).alias(f"{side}_{c}")
        for c in ("lat", "lon") for side, pick in (("min", F.array_min), ("max", F.array_max))])


def park_nests(sightings: DataFrame, parks: DataFrame) -> DataFrame:
    """One row for each usable park with its likeliest nest species; the excess is compared in whole numbers."""
    rings = usable_parks(parks)
    inside = assign_rings(sightings, rings.drop("name").withColumnRenamed("park_id", "area_name"))
    found = inside.groupBy(F.col("area_name").alias("park_id"), "pokemon_id").agg(F.count(F.lit(1)).alias("n_species"))
    totals = found.groupBy("park_id").agg(F.sum("n_species").alias("n_total"))
    everywhere = (
        sightings.groupBy("pokemon_id").agg(F.count(F.lit(1)).alias("n_anywhere"))
        .withColumn("n_all", F.sum("n_anywhere").over(Window.partitionBy()))  # one row for each species
    )

    def whole(c: str) -> F.Column:
        return F.col(c).cast("decimal(18,0)")

    # n_species - n_total * n_anywhere / n_all, times n_all.
    excess = whole("n_species") * whole("n_all") - whole("n_total") * whole("n_anywhere")
    expected = F.col("n_total") * F.col("n_anywhere").cast("double") / F.col("n_all")
    best = (
        found.join(totals, "park_id").join(everywhere, "pokemon_id")
        .groupBy("park_id", "n_total")
        .agg(F.max_by(F.struct("pokemon_id", "n_species", expected.alias("expected")),
                      F.struct(excess, -F.col("pokemon_id"))).alias("best"))
    )
    return rings.select("park_id", "name").join(best, "park_id", "left").select(
        "park_id", "name", F.coalesce("n_total", F.lit(0)).alias("n_total"), "best.*",
        (F.col("best.n_species") / F.col("n_total")).alias("share"))


def nest_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely nest species of every park during the event."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "lat", "lon", "expire_timestamp"))
    event = loaded.where(period_filter(EVENT)).drop("expire_timestamp")
    return park_nests(written_once(event, "park-sightings"), read_table(spark, data_dir, "nest_geofences"))
