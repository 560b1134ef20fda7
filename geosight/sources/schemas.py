"""Explicit schemas of the raw extracts and of the warehouse tables.

Reading with a fixed schema keeps types stable whatever the file writer
inferred, and lets Spark prune columns at the scan.
"""

from __future__ import annotations


def _schema(text: str) -> str:
    """Schemas are kept as DDL strings, which every reader accepts."""
    return " ".join(text.split())


# The 23 sighting columns the warehouse stores, in warehouse order.
SIGHTING_COLUMNS = (
    "id", "spawn_id", "lat", "lon", "weight", "height", "size", "expire_timestamp",
    "first_seen_timestamp", "pokemon_id", "atk_iv", "cp", "def_iv", "sta_iv", "form", "level",
    "weather", "costume", "expire_timestamp_verified", "display_pokemon_id", "is_ditto",
    "shiny", "pvp",
)

SIGHTINGS = _schema(
    "id string, spawn_id bigint, lat double, lon double, weight double, height double, size int, "
    "expire_timestamp bigint, first_seen_timestamp bigint, pokemon_id int, atk_iv int, cp int, "
    "def_iv int, sta_iv int, form int, level int, weather int, costume int, "
    "expire_timestamp_verified int, display_pokemon_id int, is_ditto int, shiny int, pvp string, "
    "updated bigint"
)

SPAWNPOINTS = _schema(
    "id bigint, lat double, lon double, updated bigint, last_seen bigint, despawn_sec int"
)

GYM_SNAPSHOTS = _schema(
    "id string, lat double, lon double, name string, url string, last_modified_timestamp bigint, "
    "guarding_pokemon_id int, team_id int, sponsor_id int, partner_id string, "
    "first_seen_timestamp bigint, raid_spawn_timestamp bigint, raid_battle_timestamp bigint, "
    "raid_end_timestamp bigint, raid_pokemon_id int, raid_pokemon_form int, raid_level int, "
    "ex_raid_eligible int, raid_pokemon_gender int, raid_pokemon_costume int, "
    "raid_pokemon_evolution int, ar_scan_eligible int, batch_id bigint"
)

INCIDENTS = _schema(
    "id string, pokestop_id string, start bigint, expiration bigint, display_type int, style int, "
    "character int, updated bigint"
)

GEOFENCE_AREAS = _schema("AreaName string, Coordinates string")

AREA_CATALOGUE = _schema("section string, area_name string, label string, position int")

SPECIES_NAMES = _schema("species_key string, name string")

NEST_GEOFENCES = _schema("park_id bigint, name string, ring array<struct<lat: double, lon: double>>")

RAW_SCHEMAS = {
    "sightings": SIGHTINGS,
    "spawnpoints": SPAWNPOINTS,
    "gym_snapshots": GYM_SNAPSHOTS,
    "incidents": INCIDENTS,
    "geofence_areas": GEOFENCE_AREAS,
    "area_catalogue": AREA_CATALOGUE,
    "species_names": SPECIES_NAMES,
    "nest_geofences": NEST_GEOFENCES,
}

LEAGUES = ("little", "great", "ultra")
FLAG_COLUMNS = tuple(f"{league}_rank_1" for league in LEAGUES)
