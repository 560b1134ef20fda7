"""Models over space and attributes: spawn point clusters, species hotspots, disguise scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EventWindow, shared_dir
from geosight.functions.time import in_event
from geosight.operators.classifier import train_and_score
from geosight.operators.components import linked_components
from geosight.operators.kmeans import grouped_kmeans
from geosight.plans.sightings import load_from
from geosight.plans.species_analysis import first_spawnpoints
from geosight.sources.storage import written_once
from geosight.sources.tables import read_table

# Spawn points closer than this many metres belong to one cluster.
LINK_DISTANCE_M = 70.0
# Disguise classifier: sightings first seen before 2026-03-15 00:00 UTC train the model.
TRAIN_CUTOFF = 1773532800
CLASSIFIER_COLUMNS = (
    "id", "pokemon_id", "display_pokemon_id", "is_ditto", "first_seen_timestamp", "weight", "height", "cp", "level",
)


def spawn_clusters(spawnpoints: DataFrame, max_m: float = LINK_DISTANCE_M) -> DataFrame:
    """(spawn_id, component, component_size) of spawn points chained within ``max_m`` metres."""
    points = first_spawnpoints(spawnpoints).select("id", "lat", "lon")
    return linked_components(points, max_m).select(
        F.col("id").alias("spawn_id"), "component", F.col("component_size").cast("bigint").alias("component_size")
    )


def spawn_cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of spawn points chained within 70 metres of each other."""
    shared_dir(spark)
    return spawn_clusters(read_table(spark, data_dir, "spawnpoints"))


def species_hotspots(loaded: DataFrame, k: int = 5, min_sightings: int = 100,
                     window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """k spatial clusters of each species with at least ``min_sightings`` event sightings."""
    rows = loaded.where(in_event("expire_timestamp", window))
    counts = rows.groupBy("pokemon_id").agg(F.count(F.lit(1)).alias("n"))
    # One small row per species; joined by broadcast so the busiest species
    # (a large share of all rows) never lands in a single join task.
    common = F.broadcast(counts.where(F.col("n") >= min_sightings).select("pokemon_id"))
    points = rows.join(common, "pokemon_id", "left_semi").select(
        F.col("pokemon_id").alias("grp"), F.col("lat").alias("x"), F.col("lon").alias("y")
    )
    return grouped_kmeans(points, k).select(
        F.col("grp").cast("int").alias("pokemon_id"), F.col("cluster").cast("int").alias("cluster"),
        F.col("cx").alias("center_lat"), F.col("cy").alias("center_lon"), "n",
    )


def hotspot_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five spatial hotspots of each common species during the event."""
    shared_dir(spark)
    return species_hotspots(load_from(spark, data_dir, ("pokemon_id", "lat", "lon", "expire_timestamp")))


def disguise_scores(loaded: DataFrame, cutoff: int = TRAIN_CUTOFF) -> DataFrame:
    """Train on sightings first seen before ``cutoff``; score the later ones with p_ditto."""
    train = loaded.where(F.col("first_seen_timestamp") < cutoff)
    score = loaded.where(F.col("first_seen_timestamp") >= cutoff)
    return train_and_score(train, score)


def ditto_disguise_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each later sighting is a disguise, learned from earlier ones."""
    shared_dir(spark)
    # Norms, scaling, fit and scoring all read these rows.
    return disguise_scores(written_once(load_from(spark, data_dir, CLASSIFIER_COLUMNS), "disguises"))
