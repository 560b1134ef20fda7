"""Species-level analyses over loaded sightings: sizes, hotspots, shiny odds, nests,
disguises, quantiles, spawn point activity, league entries, names and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EVENT, NON_EVENT, EventWindow
from geosight.functions.display import regex_search
from geosight.functions.quality import pvp_entries
from geosight.functions.stats import wilson_bounds
from geosight.functions.time import in_event
from geosight.operators.dedup import first_by_key
from geosight.plans.sightings import load_from
from geosight.sources.storage import written_once
from geosight.sources.tables import read_sightings, read_table

# Search patterns of the name search query: a wildcard match and an anchored prefix.
SEARCH_PATTERNS = ("r.b", "^mr\\. ")


def species_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight, height and size class of each species group (all periods)."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "form", "weight", "height", "size"))
    return loaded.groupBy("pokemon_id", "form").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("weight").alias("avg_weight"),
        F.avg("height").alias("avg_height"),
        F.avg("size").alias("avg_size"),
    )


def size_outliers(loaded: DataFrame, limit: float = 3.0) -> DataFrame:
    """Sightings whose weight or height is at least ``limit`` standard deviations off the mean of the species shown.

    The norms hold one row for each species, so the join moves no sightings
    while they fit a broadcast, and adaptive execution splits a busy species otherwise.
    """
    shown = loaded.withColumn("shown_pokemon_id", F.coalesce("display_pokemon_id", "pokemon_id"))
    norms = shown.groupBy("shown_pokemon_id").agg(*[
        stat for c in ("weight", "height") for stat in (
            F.avg(c).alias(f"{c}_mean"),
            # Equal values have no spread, whatever the rounding of their mean leaves.
            F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"{c}_spread"))
    ])
    scored = shown.join(norms, "shown_pokemon_id").withColumns({
        f"{c}_z": F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_spread")) for c in ("weight", "height")})
    return scored.where((F.abs("weight_z") >= limit) | (F.abs("height_z") >= limit)).select(
        "id", "shown_pokemon_id", "weight", "height", "weight_z", "height_z", "is_ditto")


def species_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings unusually light, heavy, small or tall for the species shown, a sign of a disguise."""
    columns = ("id", "pokemon_id", "display_pokemon_id", "weight", "height", "is_ditto")
    return size_outliers(written_once(load_from(spark, data_dir, columns), "sizes"))


def hotspot_cells(loaded: DataFrame, k: int = 3, cells_per_degree: int = 100) -> DataFrame:
    """The ``k`` busiest grid cells of each species (ties by cell_lat, then cell_lon)."""
    m = float(cells_per_degree)
    counts = loaded.groupBy(
        "pokemon_id",
        F.floor(F.col("lat") * F.lit(m)).alias("cell_lat"),
        F.floor(F.col("lon") * F.lit(m)).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("pokemon_id").orderBy(F.col("n").desc(), "cell_lat", "cell_lon")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("pokemon_id", "rank", "cell_lat", "cell_lon", "n")
    )


def species_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest 0.01-degree cells of each species."""
    return hotspot_cells(load_from(spark, data_dir, ("pokemon_id", "lat", "lon")))


def shiny_intervals(loaded: DataFrame, z: float = 1.96) -> DataFrame:
    """Shiny rate per species group with a Wilson score interval; unknown shiny ignored."""
    grouped = loaded.where(F.col("shiny").isNotNull()).groupBy("pokemon_id", "form").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("shiny") == 1).alias("shinies")
    )
    low, high = wilson_bounds(F.col("shinies"), F.col("n"), z)
    return grouped.select(
        "pokemon_id", "form", "n", "shinies",
        (F.col("shinies") / F.col("n")).alias("rate"),
        low.alias("wilson_low"), high.alias("wilson_high"),
    )


def shiny_odds_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shiny odds of each species group with 95% Wilson bounds."""
    return shiny_intervals(load_from(spark, data_dir, ("pokemon_id", "form", "shiny")))


def nests(loaded: DataFrame, window: EventWindow = DEFAULT_WINDOW, min_total: int = 10,
          min_share: float = 0.5) -> DataFrame:
    """Spawn points whose event sightings are dominated by one species (forms merged).

    Counts are reduced per (spawn, species) first, so a hot spawn point is
    combined map-side; the leader per spawn point is a max over a struct
    (count, then smaller species id).
    """
    per_species = (
        loaded.where(in_event("expire_timestamp", window) & F.col("spawn_id").isNotNull())
        .groupBy("spawn_id", "pokemon_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_spawn = per_species.groupBy("spawn_id").agg(
        F.sum("n").alias("n_total"),
        F.max(F.struct(F.col("n"), (-F.col("pokemon_id")).alias("neg_id"))).alias("top"),
    )
    out = per_spawn.select(
        "spawn_id",
        (-F.col("top.neg_id")).cast("int").alias("pokemon_id"),
        F.col("n_total").cast("bigint").alias("n_total"),
        F.col("top.n").alias("n_species"),
        (F.col("top.n") / F.col("n_total")).alias("share"),
    )
    return out.where((F.col("n_total") >= min_total) & (F.col("share") >= min_share))


def nest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spawn points dominated by one species during the event."""
    return nests(load_from(spark, data_dir, ("spawn_id", "pokemon_id", "expire_timestamp")))


def disguise_rates(loaded_with_period: DataFrame) -> DataFrame:
    """Per shown species and period: disguised sightings and their share of all shown as it.

    One aggregate keyed on the shown species: the disguise's displayed
    species for disguised rows, the species itself for the others.
    """
    disguised = F.col("is_ditto") == 1
    shown = F.when(disguised, F.col("display_pokemon_id")).otherwise(F.col("pokemon_id"))
    grouped = (
        loaded_with_period.where(F.col("period").isNotNull())
        .groupBy(shown.alias("display_pokemon_id"), "period")
        .agg(F.count_if(disguised).alias("n_disguised"), F.count(F.lit(1)).alias("n_shown"))
    )
    return grouped.where(F.col("n_disguised") >= 1).select(
        "display_pokemon_id", "period", "n_disguised", "n_shown",
        (F.col("n_disguised") / F.col("n_shown") * F.lit(100.0)).alias("disguise_rate"),
    )


def ditto_disguise_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each displayed species was a disguise, per period."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "display_pokemon_id", "is_ditto", "expire_timestamp", "period"))
    return disguise_rates(loaded)


def level_cp_quantiles(loaded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of level and cp per species group (mergeable sketches)."""
    qs = F.array(F.lit(0.5), F.lit(0.9))
    # Groups without any level are left out; a row without one still counts for cp.
    grouped = loaded.groupBy("pokemon_id", "form").agg(
        F.percentile_approx("level", qs, accuracy).alias("lv"),
        F.percentile_approx("cp", qs, accuracy).alias("cp"),
    ).where(F.col("lv").isNotNull())
    return grouped.select(
        "pokemon_id", "form",
        F.col("lv")[0].cast("int").alias("level_p50"), F.col("lv")[1].cast("int").alias("level_p90"),
        F.col("cp")[0].cast("int").alias("cp_p50"), F.col("cp")[1].cast("int").alias("cp_p90"),
    )


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate level and combat power quantiles of each species group."""
    return level_cp_quantiles(load_from(spark, data_dir, ("pokemon_id", "form", "level", "cp")))


def first_spawnpoints(spawnpoints: DataFrame) -> DataFrame:
    """One row per spawn point id: the row with the smallest ``updated``."""
    return first_by_key(spawnpoints, "id", ["updated", "last_seen", "lat", "lon", "despawn_sec"])


def spawn_activity(loaded_with_period: DataFrame, spawnpoints: DataFrame) -> DataFrame:
    """Sightings per spawn point by period with first and last expiry; idle points included.

    Sightings are aggregated by spawn_id before the join, so hot spawn points
    never skew it.
    """
    per_spawn = (
        loaded_with_period.where(F.col("spawn_id").isNotNull())
        .groupBy("spawn_id")
        .agg(
            F.count(F.lit(1)).alias("n_sightings"),
            F.count_if(F.col("period") == EVENT).alias("n_event"),
            F.count_if(F.col("period") == NON_EVENT).alias("n_non_event"),
            F.min("expire_timestamp").alias("first_expire"),
            F.max("expire_timestamp").alias("last_expire"),
        )
    )
    points = first_spawnpoints(spawnpoints).select(F.col("id").alias("spawn_id"), "lat", "lon")
    return points.join(per_spawn, "spawn_id", "left").select(
        "spawn_id", "lat", "lon",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sightings", "n_event", "n_non_event")],
        "first_expire", "last_expire",
    )


def spawnpoint_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per known spawn point by period, with first and last expiry."""
    loaded = load_from(spark, data_dir, ("spawn_id", "expire_timestamp", "period"))
    return spawn_activity(loaded, read_table(spark, data_dir, "spawnpoints"))


def despawn_seconds(raw: DataFrame, spawnpoints: DataFrame) -> DataFrame:
    """Most frequent verified ``expire_timestamp mod 3600`` per spawn point against the stored value."""
    verified = raw.where(
        F.col("spawn_id").isNotNull() & F.col("expire_timestamp").isNotNull()
        & (F.col("expire_timestamp_verified") == 1)
    ).select("id", "updated", "spawn_id", "expire_timestamp")
    one = first_by_key(verified, "id", ["updated", "spawn_id", "expire_timestamp"])
    per_second = one.groupBy("spawn_id", F.pmod("expire_timestamp", F.lit(3600)).cast("int").alias("sec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_spawn = per_second.groupBy("spawn_id").agg(
        F.sum("n").alias("n_verified"),
        F.max(F.struct(F.col("n"), (-F.col("sec")).alias("neg_sec"))).alias("top"),
    )
    stored = first_spawnpoints(spawnpoints).select(F.col("id").alias("spawn_id"), F.col("despawn_sec").alias("stored"))
    return per_spawn.join(stored, "spawn_id", "left").select(
        "spawn_id",
        (-F.col("top.neg_sec")).cast("int").alias("despawn_second"),
        F.col("n_verified").cast("bigint").alias("n_verified"),
        F.col("top.n").alias("n_agree"),
        F.col("stored").cast("int").alias("stored"),
    )


def spawnpoint_despawn_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each spawn point's despawn second from verified expiries and compare with the stored one."""
    return despawn_seconds(read_sightings(spark, data_dir), read_table(spark, data_dir, "spawnpoints"))


def rank_entries(loaded: DataFrame) -> DataFrame:
    """One row per league entry of each pvp document: (id, league, position, competition_rank)."""
    return loaded.select("id", F.explode(pvp_entries("pvp")).alias("e")).select(
        "id", "e.league", "e.position", "e.competition_rank"
    )


def pvp_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """League entries of every loaded sighting's pvp document."""
    return rank_entries(load_from(spark, data_dir, ("id", "pvp")))


def name_lookup(names: DataFrame) -> DataFrame:
    """(pokemon_id, name) for dictionary rows whose trimmed key is a decimal integer."""
    key = F.regexp_replace(F.col("species_key"), r"^\s+|\s+$", "")
    return names.where(key.rlike(r"^[+-]?[0-9]+$")).select(
        key.try_cast("int").alias("pokemon_id"), "name"
    ).where(F.col("pokemon_id").isNotNull())


def species_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species name dictionary as an integer-keyed lookup table."""
    return name_lookup(read_table(spark, data_dir, "species_names"))


def search_names(lookup: DataFrame, patterns: Sequence[str], literal: bool = False) -> DataFrame:
    """(pattern, pokemon_id, name) for every name matching each pattern, case-insensitively."""
    out = lookup.select(F.lit(None).cast("string").alias("pattern"), "pokemon_id", "name").limit(0)
    for pattern in patterns:
        hits = lookup.where(regex_search("name", pattern, literal)).select(
            F.lit(pattern).alias("pattern"), "pokemon_id", "name"
        )
        out = out.unionByName(hits)
    return out


def species_search(spark: SparkSession, data_dir: str, patterns: Sequence[str] = SEARCH_PATTERNS) -> DataFrame:
    """Species whose display names match regular-expression searches."""
    return search_names(name_lookup(read_table(spark, data_dir, "species_names")), patterns)
