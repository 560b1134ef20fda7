"""Reference SQL for DuckDB, stating what the queries return in a second engine.

Each constant is a complete query over views named after the raw tables
(``sightings``, ``geofence_areas``, ...).  They are written independently of
the Spark plans: containment uses an edge table and a grouped crossing count
instead of array functions, league flags use JSON paths, and shares use
window aggregates over the grouped rows.  Tests run them and compare.
"""

from __future__ import annotations

from geosight.config import EVENT_END, EVENT_START

_FLAG = (
    "coalesce(list_bool_or(list_transform(json_extract_string("
    "CASE WHEN json_valid(pvp) AND json_type(CASE WHEN json_valid(pvp) THEN pvp END) = 'OBJECT' THEN pvp END, "
    "'$.{lg}[*].competition_rank'), lambda v: TRY_CAST(v AS DOUBLE) = 1)), false)::INTEGER AS {lg}_rank_1"
)

# Encountered sightings, one per id (smallest updated), with score, flags and period.
LOADED_SIGHTINGS_CTE = f"""
enc AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated) AS rn
  FROM sightings WHERE atk_iv IS NOT NULL
),
loaded AS (
  SELECT id, spawn_id, lat, lon, weight, height, size, expire_timestamp, first_seen_timestamp,
    pokemon_id, atk_iv, cp, def_iv, sta_iv, form, level, weather, costume,
    expire_timestamp_verified, display_pokemon_id, is_ditto, shiny, pvp,
    CAST(round(CAST(atk_iv + def_iv + sta_iv AS DOUBLE) * 100 / 45, 2) AS DECIMAL(5,2)) AS iv,
    {_FLAG.format(lg='little')},
    {_FLAG.format(lg='great')},
    {_FLAG.format(lg='ultra')},
    CASE WHEN expire_timestamp BETWEEN {EVENT_START} AND {EVENT_END} THEN 'LF'
         WHEN expire_timestamp IS NOT NULL THEN 'NE' END AS period
  FROM enc WHERE rn = 1
)"""

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# Area validation: one row per distinct (name, text) with reason and vertices.
AREA_CHECK_CTE = rf"""
area_rows AS (
  SELECT DISTINCT AreaName AS area_name, Coordinates AS coordinates FROM geofence_areas
),
area_tokens AS (
  SELECT area_name, coordinates,
    list_transform(string_split(regexp_replace(coordinates, '^\s+|\s+$', '', 'g'), ','),
      lambda p: regexp_split_to_array(regexp_replace(p, '^\s+|\s+$', '', 'g'), '\s+')) AS toks
  FROM area_rows
),
area_checked AS (
  SELECT area_name, coordinates, toks,
    CASE
      WHEN coordinates IS NULL OR regexp_replace(coordinates, '^\s+|\s+$', '', 'g') = '' THEN 'null_ring'
      WHEN NOT list_bool_and(list_transform(toks, lambda t: len(t) = 2
             AND regexp_full_match(t[1], '{_NUM}') AND regexp_full_match(t[2], '{_NUM}'))) THEN 'non_numeric'
      WHEN len(toks) < 4 THEN 'too_few_vertices'
      WHEN CAST(toks[1][1] AS DOUBLE) <> CAST(toks[len(toks)][1] AS DOUBLE)
        OR CAST(toks[1][2] AS DOUBLE) <> CAST(toks[len(toks)][2] AS DOUBLE) THEN 'not_closed'
    END AS reason
  FROM area_tokens
),
vertices AS (
  SELECT area_name, coordinates, v.i AS pos, CAST(v.t[1] AS DOUBLE) AS x, CAST(v.t[2] AS DOUBLE) AS y
  FROM (SELECT area_name, coordinates, unnest(list_transform(toks, lambda t, i: {{'t': t, 'i': i}})) AS v
        FROM area_checked WHERE reason IS NULL)
),
edges AS (
  SELECT a.area_name, a.coordinates, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM vertices a JOIN vertices b
    ON a.area_name = b.area_name AND a.coordinates = b.coordinates AND b.pos = a.pos + 1
),
boxes AS (
  SELECT area_name, coordinates, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
  FROM vertices GROUP BY area_name, coordinates
)"""

# (id, area_name) for every loaded sighting strictly inside a valid ring.
MEMBERSHIP_CTE = """
candidates AS (
  SELECT s.id, s.lat, s.lon, b.area_name, b.coordinates
  FROM loaded s JOIN boxes b ON s.lat BETWEEN b.min_x AND b.max_x AND s.lon BETWEEN b.min_y AND b.max_y
),
ring_membership AS (
  SELECT c.id, c.area_name
  FROM candidates c JOIN edges e ON c.area_name = e.area_name AND c.coordinates = e.coordinates
  GROUP BY c.id, c.area_name, c.coordinates
  HAVING sum(CASE WHEN ((e.y1 > c.lon) <> (e.y2 > c.lon))
                  AND (((e.x2 - e.x1) * (c.lon - e.y1) - (e.y2 - e.y1) * (c.lat - e.x1) > 0) = (e.y2 > e.y1))
             THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.x2 - e.x1) * (c.lon - e.y1) - (e.y2 - e.y1) * (c.lat - e.x1) = 0
                     AND c.lat BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND c.lon BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
),
membership AS (SELECT DISTINCT id, area_name FROM ring_membership),
in_area AS (
  SELECT m.area_name, s.* FROM membership m JOIN loaded s USING (id)
)"""


def _species_select(scope: str, share: str, with_position: bool) -> str:
    pos = "avg(lat) AS avg_lat, avg(lon) AS avg_lon," if with_position else ""
    pos_out = "avg_lat, avg_lon," if with_position else ""
    part = f"PARTITION BY {scope}" if scope else ""
    denom = f"sum(count_poke) OVER ({part})" if share == "total" else f"count(pokemon_id) OVER ({part})"
    keys = f"{scope}, " if scope else ""
    rates = ",\n    ".join(
        f"{n}, CAST({n} AS DOUBLE) / count_poke * 100 AS {r}" for n, r in (
            ("iv_100", "iv100_percentage"), ("iv_0", "iv0_percentage"), ("shinies", "shiny_odds"),
            ("little_top_1", "little_top1_percentage"), ("great_top_1", "great_top1_percentage"),
            ("ultra_top_1", "ultra_top1_percentage"),
        )
    )
    return f"""
grouped AS (
  SELECT {keys}pokemon_id, form, count(pokemon_id) AS count_poke, avg(level) AS avg_level,
    CAST(sum(iv) AS DOUBLE) / count(iv) AS avg_iv, {pos}
    count(*) FILTER (WHERE iv = 100) AS iv_100, count(*) FILTER (WHERE iv = 0) AS iv_0,
    count(*) FILTER (WHERE shiny = 1) AS shinies,
    count(*) FILTER (WHERE little_rank_1 = 1) AS little_top_1,
    count(*) FILTER (WHERE great_rank_1 = 1) AS great_top_1,
    count(*) FILTER (WHERE ultra_rank_1 = 1) AS ultra_top_1
  FROM src GROUP BY {keys}pokemon_id, form
)
SELECT {keys}pokemon_id, form, count_poke,
    CAST(count_poke AS DOUBLE) / {denom} * 100 AS percentage,
    avg_level, avg_iv, {pos_out}
    {rates}
FROM grouped"""


def _area_stats(period: str, share: str) -> str:
    return (
        f"WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},\n"
        f"src AS (SELECT * FROM in_area WHERE period = '{period}'),"
        + _species_select("area_name", share, True)
    )


def _global_stats(period: str) -> str:
    return (
        f"WITH {LOADED_SIGHTINGS_CTE},\nsrc AS (SELECT * FROM loaded WHERE period = '{period}'),"
        + _species_select("", "group_count", False)
    )


AREA_SPECIES_STATS_EVENT = _area_stats("LF", "total")
AREA_SPECIES_STATS_NON_EVENT = _area_stats("NE", "group_count")
GLOBAL_SPECIES_STATS_EVENT = _global_stats("LF")
GLOBAL_SPECIES_STATS_NON_EVENT = _global_stats("NE")

_METRIC_FILTERS = {
    "iv100": "iv = 100", "iv0": "iv = 0", "little_top_1": "little_rank_1 = 1",
    "great_top_1": "great_rank_1 = 1", "ultra_top_1": "ultra_rank_1 = 1",
}


def hourly_metric_counts(metric: str, period: str) -> str:
    """Hour-of-day count of one metric in one period."""
    return (
        f"WITH {LOADED_SIGHTINGS_CTE}\n"
        f"SELECT CAST(floor((expire_timestamp % 86400) / 3600) AS INTEGER) AS hourly_date, "
        f"count(*) AS {metric} FROM loaded WHERE period = '{period}' AND {_METRIC_FILTERS[metric]} "
        f"GROUP BY 1"
    )


HOURLY_ALL_METRIC_COUNTS = f"WITH {LOADED_SIGHTINGS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, period, CAST(floor((expire_timestamp % 86400) / 3600) AS INTEGER) AS hourly_date, "
    f"count(*) AS n FROM loaded WHERE period IS NOT NULL AND {cond} GROUP BY 1, 2, 3"
    for m, cond in _METRIC_FILTERS.items()
)

PERIOD_COMPARISON = f"""WITH {LOADED_SIGHTINGS_CTE}
SELECT pokemon_id, form,
  count(*) FILTER (WHERE period = 'LF') AS lf_count,
  count(*) FILTER (WHERE period = 'NE') AS ne_count,
  count(*) FILTER (WHERE period = 'LF') / 102.0 AS lf_per_hour,
  count(*) FILTER (WHERE period = 'NE') / 570.0 AS ne_per_hour,
  CASE WHEN count(*) FILTER (WHERE period = 'NE') > 0 THEN
    (count(*) FILTER (WHERE period = 'LF') / 102.0) / (count(*) FILTER (WHERE period = 'NE') / 570.0) END AS uplift,
  count(*) FILTER (WHERE period = 'LF' AND iv = 100) AS lf_iv100,
  count(*) FILTER (WHERE period = 'NE' AND iv = 100) AS ne_iv100
FROM loaded WHERE period IS NOT NULL GROUP BY pokemon_id, form"""

AREA_VALIDATION = f"""WITH {AREA_CHECK_CTE}
SELECT c.area_name, c.coordinates, c.reason IS NULL AS valid, c.reason,
  CASE WHEN c.reason IN ('null_ring', 'non_numeric') THEN NULL ELSE len(c.toks) END::INTEGER AS n_vertices,
  b.min_x AS min_lat, b.max_x AS max_lat, b.min_y AS min_lon, b.max_y AS max_lon
FROM area_checked c LEFT JOIN boxes b
  ON c.reason IS NULL AND c.area_name = b.area_name AND c.coordinates = b.coordinates"""

SIGHTING_AREA_PAIRS = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE}
SELECT id, area_name, pokemon_id, form, lat, lon, expire_timestamp, period FROM in_area"""

TOP_SPECIES_PER_AREA = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
counts AS (
  SELECT area_name, period, pokemon_id, form, count(*) AS count_poke
  FROM in_area WHERE period IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_name, period
      ORDER BY count_poke DESC, pokemon_id ASC, form ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts
)
SELECT area_name, period, rank, pokemon_id, form, count_poke FROM ranked WHERE rank <= 10"""

SPECIES_SIZE_STATS = f"""WITH {LOADED_SIGHTINGS_CTE}
SELECT pokemon_id, form, count(*) AS n, avg(weight) AS avg_weight, avg(height) AS avg_height,
  avg(size) AS avg_size
FROM loaded GROUP BY pokemon_id, form"""

SPECIES_HOTSPOT_CELLS = f"""WITH {LOADED_SIGHTINGS_CTE},
cells AS (
  SELECT pokemon_id, CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
    count(*) AS n
  FROM loaded GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pokemon_id ORDER BY n DESC, cell_lat, cell_lon) AS INTEGER) AS rank
  FROM cells
)
SELECT pokemon_id, rank, cell_lat, cell_lon, n FROM ranked WHERE rank <= 3"""

SHINY_WILSON_INTERVALS = f"""WITH {LOADED_SIGHTINGS_CTE},
g AS (
  SELECT pokemon_id, form, count(*) AS n, count(*) FILTER (WHERE shiny = 1) AS shinies
  FROM loaded WHERE shiny IS NOT NULL GROUP BY pokemon_id, form
),
p AS (SELECT *, CAST(shinies AS DOUBLE) / n AS rate FROM g)
SELECT pokemon_id, form, n, shinies, rate,
  (rate + 1.96 * 1.96 / (2.0 * n) - 1.96 * sqrt(rate * (1 - rate) / n + 1.96 * 1.96 / (4.0 * n * n)))
    / (1 + 1.96 * 1.96 / n) AS wilson_low,
  (rate + 1.96 * 1.96 / (2.0 * n) + 1.96 * sqrt(rate * (1 - rate) / n + 1.96 * 1.96 / (4.0 * n * n)))
    / (1 + 1.96 * 1.96 / n) AS wilson_high
FROM p"""

NEST_CANDIDATES = f"""WITH {LOADED_SIGHTINGS_CTE},
c AS (
  SELECT spawn_id, pokemon_id, count(*) AS n FROM loaded
  WHERE period = 'LF' AND spawn_id IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT *, sum(n) OVER (PARTITION BY spawn_id) AS n_total,
    row_number() OVER (PARTITION BY spawn_id ORDER BY n DESC, pokemon_id) AS r
  FROM c
)
SELECT spawn_id, pokemon_id, CAST(n_total AS BIGINT) AS n_total, n AS n_species,
  CAST(n AS DOUBLE) / n_total AS share
FROM t WHERE r = 1 AND n_total >= 10 AND CAST(n AS DOUBLE) / n_total >= 0.5"""

DISGUISE_RATES = f"""WITH {LOADED_SIGHTINGS_CTE},
d AS (
  SELECT display_pokemon_id, period, count(*) AS n_disguised FROM loaded
  WHERE is_ditto = 1 AND period IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT pokemon_id, period, count(*) AS n_other FROM loaded
  WHERE is_ditto <> 1 AND period IS NOT NULL GROUP BY ALL
)
SELECT d.display_pokemon_id, d.period, d.n_disguised, d.n_disguised + coalesce(o.n_other, 0) AS n_shown,
  CAST(d.n_disguised AS DOUBLE) / (d.n_disguised + coalesce(o.n_other, 0)) * 100 AS disguise_rate
FROM d LEFT JOIN o ON o.pokemon_id = d.display_pokemon_id AND o.period = d.period"""

SPAWNPOINT_ACTIVITY = f"""WITH {LOADED_SIGHTINGS_CTE},
sp AS (
  SELECT id, lat, lon, row_number() OVER (PARTITION BY id ORDER BY updated) AS r FROM spawnpoints
),
agg AS (
  SELECT spawn_id, count(*) AS n, count(*) FILTER (WHERE period = 'LF') AS n_event,
    count(*) FILTER (WHERE period = 'NE') AS n_non_event,
    min(expire_timestamp) AS first_expire, max(expire_timestamp) AS last_expire
  FROM loaded WHERE spawn_id IS NOT NULL GROUP BY spawn_id
)
SELECT sp.id AS spawn_id, sp.lat, sp.lon, coalesce(agg.n, 0) AS n_sightings,
  coalesce(agg.n_event, 0) AS n_event, coalesce(agg.n_non_event, 0) AS n_non_event,
  agg.first_expire, agg.last_expire
FROM sp LEFT JOIN agg ON agg.spawn_id = sp.id WHERE sp.r = 1"""

SPAWNPOINT_DESPAWN_SECOND = """WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated) AS r FROM sightings
  WHERE spawn_id IS NOT NULL AND expire_timestamp IS NOT NULL AND expire_timestamp_verified = 1
),
s AS (SELECT spawn_id, CAST(expire_timestamp % 3600 AS INTEGER) AS sec, count(*) AS n FROM v WHERE r = 1 GROUP BY ALL),
t AS (
  SELECT *, sum(n) OVER (PARTITION BY spawn_id) AS n_verified,
    row_number() OVER (PARTITION BY spawn_id ORDER BY n DESC, sec) AS k FROM s
),
sp AS (SELECT id, despawn_sec, row_number() OVER (PARTITION BY id ORDER BY updated) AS r FROM spawnpoints)
SELECT t.spawn_id, t.sec AS despawn_second, CAST(t.n_verified AS BIGINT) AS n_verified, t.n AS n_agree,
  sp.despawn_sec AS stored
FROM t LEFT JOIN sp ON sp.id = t.spawn_id AND sp.r = 1 WHERE t.k = 1"""

SPECIES_NAME_LOOKUP = r"""SELECT CAST(trim(species_key) AS INTEGER) AS pokemon_id, name FROM species_names
WHERE regexp_full_match(trim(species_key), '[+-]?[0-9]+')"""

GYM_LATEST_STATE = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS k FROM gym_snapshots
)
SELECT id, batch_id, name, lat, lon, team_id, last_modified_timestamp, raid_level, raid_pokemon_id
FROM r WHERE k = 1"""

RAID_HISTORY_ROWS = """WITH s AS (
  SELECT * FROM gym_snapshots WHERE raid_spawn_timestamp IS NOT NULL
),
g AS (
  SELECT id, raid_spawn_timestamp, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    count(DISTINCT batch_id) AS n_snapshots
  FROM s GROUP BY ALL
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY id, raid_spawn_timestamp ORDER BY batch_id DESC) AS k FROM s
)
SELECT g.id AS gym_id, g.raid_spawn_timestamp, l.raid_battle_timestamp, l.raid_end_timestamp, l.raid_level,
  l.raid_pokemon_id, g.first_batch, g.last_batch, g.n_snapshots
FROM g JOIN l ON l.id = g.id AND l.raid_spawn_timestamp = g.raid_spawn_timestamp AND l.k = 1"""

RAID_BOSS_COUNTS = f"""WITH h AS ({RAID_HISTORY_ROWS})
SELECT raid_level, raid_pokemon_id, count(*) AS n_raids, count(DISTINCT gym_id) AS n_gyms FROM h GROUP BY ALL"""

INCIDENT_DAILY_SUMMARY = """WITH i AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated) AS k FROM incidents
)
SELECT display_type, CAST(to_timestamp(start) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_incidents,
  count(DISTINCT pokestop_id) AS n_stops, avg(expiration - start) AS avg_duration_sec
FROM i WHERE k = 1 GROUP BY ALL"""

FIRST_SPAWNPOINTS = """SELECT id, lat, lon, updated, last_seen, despawn_sec FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated) AS k FROM spawnpoints) WHERE k = 1"""

FIRST_INCIDENTS = """SELECT id, pokestop_id, start, expiration, display_type, style, character, updated FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated) AS k FROM incidents) WHERE k = 1"""

LOADED_SIGHTINGS = f"""WITH {LOADED_SIGHTINGS_CTE}
SELECT * EXCLUDE (period) FROM loaded"""

RAID_LOG_ROWS = """SELECT DISTINCT * EXCLUDE (batch_id), batch_id FROM gym_snapshots
WHERE raid_spawn_timestamp IS NOT NULL"""

SECTION_CATALOGUE = f"""WITH {AREA_CHECK_CTE},
names AS (SELECT DISTINCT area_name FROM area_checked WHERE reason IS NULL)
SELECT DISTINCT c.section, c.area_name, c.label, c.position, n.area_name IS NOT NULL AS has_polygon
FROM area_catalogue c LEFT JOIN names n ON n.area_name = c.area_name"""

SIGHTINGS_DEFECT_COUNTS = """WITH d AS (SELECT DISTINCT * FROM sightings)
SELECT 'rows' AS "check", count(*) AS n FROM sightings
UNION ALL SELECT 'distinct_ids', count(DISTINCT id) FROM sightings
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM sightings) - (SELECT count(*) FROM d)
UNION ALL SELECT 'conflicting_ids', count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) >= 2)
UNION ALL SELECT 'missing_encounter', count(*) FROM sightings WHERE atk_iv IS NULL
UNION ALL SELECT 'partial_iv', count(*) FROM sightings WHERE atk_iv IS NOT NULL AND (def_iv IS NULL OR sta_iv IS NULL)
UNION ALL SELECT 'null_expire', count(*) FROM sightings WHERE expire_timestamp IS NULL
UNION ALL SELECT 'bad_pvp', count(*) FROM sightings WHERE pvp IS NOT NULL
  AND NOT (json_valid(pvp) AND json_type(CASE WHEN json_valid(pvp) THEN pvp END) = 'OBJECT')
UNION ALL SELECT 'orphan_spawn', count(*) FROM sightings WHERE spawn_id IS NOT NULL
  AND spawn_id NOT IN (SELECT id FROM spawnpoints)
UNION ALL SELECT 'late', count(*) FROM sightings WHERE updated > expire_timestamp + 3600"""


def _area_reports_both() -> str:
    """Both area reports as one relation with a period column (for the map and icon views)."""
    lf = _area_stats("LF", "total")
    ne = _area_stats("NE", "group_count")
    return f"(SELECT 'LF' AS period, * FROM ({lf})) UNION ALL (SELECT 'NE' AS period, * FROM ({ne}))"


_ICON_KEY = ("CASE WHEN form IS NULL OR form = 0 THEN CAST(pokemon_id AS VARCHAR) || '.png' "
             "ELSE CAST(pokemon_id AS VARCHAR) || '_f' || CAST(form AS VARCHAR) || '.png' END")

MAP_MARKER_ROWS = f"""SELECT area_name, period, pokemon_id, form, {_ICON_KEY} AS icon_key, avg_lat AS lat,
  avg_lon AS lon, count_poke, iv_100, iv_0, shinies, little_top_1, great_top_1, ultra_top_1
FROM ({_area_reports_both()})"""

MAP_CENTRES = f"""SELECT area_name, period, avg(avg_lat) AS center_lat, avg(avg_lon) AS center_lon
FROM ({_area_reports_both()}) GROUP BY area_name, period"""

MARKER_GRID_CLUSTERS = f"""WITH m AS ({MAP_MARKER_ROWS}),
px AS (
  SELECT *, (lon + 180) / 360 * 262144 AS px,
    (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 262144 AS py FROM m
)
SELECT area_name, period, CAST(floor(px / 30) AS BIGINT) AS cell_x, CAST(floor(py / 30) AS BIGINT) AS cell_y,
  count(*) AS n_markers, CAST(sum(count_poke) AS BIGINT) AS count_poke, avg(lat) AS lat, avg(lon) AS lon
FROM px GROUP BY ALL"""

ICON_NATURAL_ORDER = f"""WITH k AS (
  SELECT DISTINCT area_name, period, {_ICON_KEY} AS icon_key FROM ({_area_reports_both()})
)
SELECT area_name, period, icon_key, CAST(row_number() OVER (PARTITION BY area_name, period
  ORDER BY list_transform(regexp_extract_all(icon_key, '[0-9]+'), lambda x: CAST(x AS BIGINT)), icon_key)
  AS INTEGER) AS position
FROM k"""

REPORT_PAGE_COUNTS = f"""WITH {AREA_CHECK_CTE},
names AS (SELECT DISTINCT area_name FROM area_checked WHERE reason IS NULL UNION SELECT 'Global'),
frame AS (SELECT area_name, p.period FROM names, (VALUES ('LF'), ('NE')) AS p(period)),
area_counts AS (SELECT area_name, period, count(*) AS n FROM ({_area_reports_both()}) GROUP BY ALL),
global_counts AS (
  SELECT 'Global' AS area_name, 'LF' AS period, count(*) AS n FROM ({GLOBAL_SPECIES_STATS_EVENT})
  UNION ALL SELECT 'Global', 'NE', count(*) FROM ({GLOBAL_SPECIES_STATS_NON_EVENT})
),
counts AS (SELECT * FROM area_counts UNION ALL SELECT * FROM global_counts)
SELECT f.area_name, f.period, coalesce(c.n, 0) AS "rows", CAST(ceil(coalesce(c.n, 0) / 10) AS BIGINT) AS pages
FROM frame f LEFT JOIN counts c USING (area_name, period)"""

SECTION_SIGHTING_TOTALS = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
valid_names AS (SELECT DISTINCT area_name FROM area_checked WHERE reason IS NULL),
members AS (SELECT DISTINCT section, area_name FROM area_catalogue),
covered AS (SELECT m.* FROM members m JOIN valid_names USING (area_name)),
frame AS (SELECT DISTINCT section, p.period FROM members, (VALUES ('LF'), ('NE')) AS p(period)),
hits AS (
  SELECT DISTINCT c.section, s.period, s.id, s.iv, s.shiny
  FROM in_area s JOIN covered c USING (area_name) WHERE s.period IS NOT NULL
),
totals AS (
  SELECT section, period, count(*) AS sightings, count(*) FILTER (WHERE iv = 100) AS iv100,
    count(*) FILTER (WHERE shiny = 1) AS shinies FROM hits GROUP BY ALL
),
n_areas AS (SELECT section, count(DISTINCT area_name) AS n FROM covered GROUP BY section)
SELECT f.section, f.period, coalesce(n.n, 0) AS n_areas, coalesce(t.sightings, 0) AS sightings,
  coalesce(t.iv100, 0) AS iv100, coalesce(t.shinies, 0) AS shinies,
  CASE WHEN coalesce(t.sightings, 0) > 0 THEN CAST(t.iv100 AS DOUBLE) / t.sightings * 100 END AS iv100_percentage
FROM frame f LEFT JOIN totals t USING (section, period) LEFT JOIN n_areas n USING (section)"""

SPECIES_LOCATION_BIAS = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
area_mean AS (SELECT area_name, avg(lat) AS a_lat, avg(lon) AS a_lon FROM in_area GROUP BY area_name),
sp AS (
  SELECT area_name, pokemon_id, count(*) AS n, avg(lat) AS species_lat, avg(lon) AS species_lon
  FROM in_area GROUP BY ALL
),
spread AS (
  SELECT s.area_name, s.pokemon_id,
    sqrt(avg((i.lat - s.species_lat) * (i.lat - s.species_lat) + (i.lon - s.species_lon) * (i.lon - s.species_lon))) AS spread
  FROM in_area i JOIN sp s USING (area_name, pokemon_id) GROUP BY ALL
)
SELECT s.area_name, s.pokemon_id, s.n, s.species_lat, s.species_lon, s.species_lat - a.a_lat AS offset_lat,
  s.species_lon - a.a_lon AS offset_lon, d.spread
FROM sp s JOIN area_mean a USING (area_name) JOIN spread d USING (area_name, pokemon_id)"""

PVP_LEAGUE_ENTRIES = f"""WITH {LOADED_SIGHTINGS_CTE},
docs AS (SELECT id, CASE WHEN json_valid(pvp) AND json_type(CASE WHEN json_valid(pvp) THEN pvp END) = 'OBJECT'
  THEN pvp END AS doc FROM loaded),
leagues AS (SELECT * FROM docs, (VALUES ('little'), ('great'), ('ultra')) AS l(league) WHERE doc IS NOT NULL),
arrays AS (
  SELECT id, league, json_extract(doc, '$.' || league) AS arr FROM leagues
),
items AS (
  SELECT id, league, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS k, arr FROM arrays
  WHERE json_type(arr) = 'ARRAY'
)
SELECT id, league, CAST(k + 1 AS INTEGER) AS position,
  TRY_CAST(json_extract_string(arr, '$[' || k || '].competition_rank') AS DOUBLE) AS competition_rank
FROM items"""

AREA_REPORTS_BOTH_PERIODS = f"SELECT * FROM ({_area_reports_both()})"

HOURLY_PROFILE_BERLIN = f"""WITH {LOADED_SIGHTINGS_CTE}
SELECT period, CAST(hour(timezone('Europe/Berlin', to_timestamp(expire_timestamp))) AS INTEGER) AS hour_of_day,
  count(*) AS n_sightings, count(*) FILTER (WHERE iv = 100) AS n_iv100
FROM loaded WHERE period IS NOT NULL GROUP BY ALL"""

SPECIES_NAME_SEARCH = """WITH lookup AS (
  SELECT CAST(trim(species_key) AS INTEGER) AS pokemon_id, name FROM species_names
  WHERE regexp_full_match(trim(species_key), '[+-]?[0-9]+')
)
SELECT 'r.b' AS pattern, pokemon_id, name FROM lookup WHERE regexp_matches(name, '(?i)r.b')
UNION ALL
SELECT '^mr\\. ', pokemon_id, name FROM lookup WHERE regexp_matches(name, '(?i)^mr\\. ')"""

WIDE_GEOFENCE_LINES = f"""WITH {AREA_CHECK_CTE}
SELECT DISTINCT area_name,
  'AreaName,' || array_to_string(list_transform(range(1, len(toks) + 1),
      lambda i: 'Lat' || CAST(i AS VARCHAR) || ',Lon' || CAST(i AS VARCHAR)), ',') AS header,
  CASE WHEN regexp_matches(area_name, '[,"\\r\\n]') THEN '"' || replace(area_name, '"', '""') || '"'
       ELSE area_name END
    || ',' || array_to_string(list_transform(toks, lambda t: t[1] || ',' || t[2]), ',') AS line
FROM area_checked WHERE reason IS NULL"""

REPORT_RUN_MANIFEST = f"""WITH {AREA_CHECK_CTE},
names AS (SELECT DISTINCT area_name FROM area_checked WHERE reason IS NULL),
periods AS (SELECT * FROM (VALUES ('LF'), ('NE')) AS p(period)),
metrics AS (SELECT * FROM (VALUES ('iv100'), ('iv0'), ('little_top_1'), ('great_top_1'), ('ultra_top_1')) AS m(metric)),
area_counts AS (SELECT area_name, period, count(*) AS n FROM ({_area_reports_both()}) GROUP BY ALL),
global_counts AS (
  SELECT 'LF' AS period, count(*) AS n FROM ({GLOBAL_SPECIES_STATS_EVENT})
  UNION ALL SELECT 'NE', count(*) FROM ({GLOBAL_SPECIES_STATS_NON_EVENT})
),
surge_counts AS (SELECT metric, period, count(*) AS n FROM ({HOURLY_ALL_METRIC_COUNTS}) GROUP BY ALL)
SELECT 'area_stats' AS report, a.area_name, p.period, CAST(NULL AS VARCHAR) AS metric, coalesce(c.n, 0) AS row_count
FROM names a CROSS JOIN periods p LEFT JOIN area_counts c ON c.area_name = a.area_name AND c.period = p.period
UNION ALL
SELECT 'global_stats', 'Global', p.period, NULL, coalesce(g.n, 0) FROM periods p LEFT JOIN global_counts g USING (period)
UNION ALL
SELECT 'surge', 'Global', p.period, m.metric, coalesce(s.n, 0)
FROM metrics m CROSS JOIN periods p LEFT JOIN surge_counts s ON s.metric = m.metric AND s.period = p.period"""

AREA_PERIOD_UPLIFT = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
g AS (
  SELECT area_name, pokemon_id, form,
    count(*) FILTER (WHERE period = 'LF') AS lf_count, count(*) FILTER (WHERE period = 'NE') AS ne_count,
    count(*) FILTER (WHERE period = 'LF' AND iv = 100) AS lf_iv100,
    count(*) FILTER (WHERE period = 'NE' AND iv = 100) AS ne_iv100
  FROM in_area WHERE period IS NOT NULL GROUP BY ALL
),
a AS (SELECT area_name, nullif(sum(lf_count), 0) AS lf, nullif(sum(ne_count), 0) AS ne FROM g GROUP BY area_name)
SELECT area_name, pokemon_id, form, lf_count, ne_count,
  lf_count / CAST(102 AS DOUBLE) AS lf_per_hour, ne_count / CAST(570 AS DOUBLE) AS ne_per_hour,
  lf_count * 570 / nullif(ne_count * 102, 0) AS uplift,
  100 * lf_count / CAST(lf AS DOUBLE) AS lf_share, 100 * ne_count / CAST(ne AS DOUBLE) AS ne_share, lf_iv100, ne_iv100
FROM g JOIN a USING (area_name)"""

BEST_AREA_HOURS = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
c AS (
  SELECT period, pokemon_id, area_name, CAST(expire_timestamp // 3600 % 24 AS INTEGER) AS hour_of_day, count(*) AS n
  FROM in_area WHERE period IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, n / CAST(CASE period WHEN 'LF' THEN 4 ELSE 24 END
    + CASE WHEN hour_of_day NOT BETWEEN 14 AND 19 THEN 0 WHEN period = 'LF' THEN 1 ELSE -1 END AS DOUBLE) AS per_hour
  FROM c
)
SELECT period, pokemon_id, CAST(row_number() OVER w AS INTEGER) AS rank, area_name, hour_of_day, n, per_hour FROM r
WINDOW w AS (PARTITION BY period, pokemon_id ORDER BY per_hour DESC, area_name, hour_of_day)
QUALIFY rank <= 3"""

BUSY_HOUR_RUNS = f"""WITH {LOADED_SIGHTINGS_CTE},
h AS (
  SELECT t.s, count(l.id) AS n FROM range(1772323200, 1774742400, 3600) t(s)
  LEFT JOIN loaded l ON l.expire_timestamp // 3600 * 3600 = t.s GROUP BY t.s
),
m AS (SELECT s % 86400 AS tod, median(n) AS usual FROM h GROUP BY tod),
b AS (SELECT s, n, usual FROM h JOIN m ON s % 86400 = tod WHERE n > 2 * usual),
f AS (SELECT *, s - lag(s, 1, 0) OVER (ORDER BY s) > 3600 AS opens FROM b),
r AS (SELECT *, count(*) FILTER (WHERE opens) OVER (ORDER BY s) AS run FROM f)
SELECT min(s) AS start_timestamp, max(s) + 3600 AS end_timestamp, count(*) AS n_hours,
  CAST(sum(n) AS BIGINT) AS sightings, sum(usual) AS usual_sightings
FROM r GROUP BY run"""

SIZE_OUTLIERS = f"""WITH {LOADED_SIGHTINGS_CTE},
s AS (SELECT *, coalesce(display_pokemon_id, pokemon_id) AS shown_pokemon_id FROM loaded),
z AS (
  SELECT id, shown_pokemon_id, weight, height,
    (weight - avg(weight) OVER w) / nullif(stddev_pop(weight) OVER w, 0) AS weight_z,
    (height - avg(height) OVER w) / nullif(stddev_pop(height) OVER w, 0) AS height_z, is_ditto
  FROM s WINDOW w AS (PARTITION BY shown_pokemon_id)
)
SELECT * FROM z WHERE abs(weight_z) >= 3 OR abs(height_z) >= 3"""

PARK_NEST_SPECIES = f"""WITH {LOADED_SIGHTINGS_CTE},
ev AS (SELECT id, pokemon_id, lat, lon FROM loaded WHERE period = 'LF'),
parks AS (
  SELECT * FROM nest_geofences WHERE len(ring) >= 4 AND ring[1] = ring[-1]
    AND list_bool_and(list_transform(ring, lambda v: coalesce(isfinite(v.lat) AND isfinite(v.lon), false)))
),
sides AS (
  SELECT park_id, ring[i].lat AS x1, ring[i].lon AS y1, ring[i + 1].lat AS x2, ring[i + 1].lon AS y2
  FROM (SELECT park_id, ring, unnest(range(1, len(ring))) AS i FROM parks)
),
near AS (
  SELECT * FROM ev JOIN (
    SELECT park_id, min(x1) AS x_lo, max(x1) AS x_hi, min(y1) AS y_lo, max(y1) AS y_hi FROM sides GROUP BY park_id
  ) ON lat BETWEEN x_lo AND x_hi AND lon BETWEEN y_lo AND y_hi
),
inside AS (
  SELECT park_id, id, any_value(pokemon_id) AS pokemon_id
  FROM (SELECT *, (x2 - x1) * (lon - y1) - (y2 - y1) * (lat - x1) AS turn FROM near JOIN sides USING (park_id))
  GROUP BY park_id, id
  HAVING count(*) FILTER (WHERE (y1 > lon) <> (y2 > lon) AND (turn > 0) = (y2 > y1)) % 2 = 1
    AND NOT bool_or(turn = 0 AND lat BETWEEN least(x1, x2) AND greatest(x1, x2)
                    AND lon BETWEEN least(y1, y2) AND greatest(y1, y2))
),
c AS (SELECT park_id, pokemon_id, count(*) AS n_species FROM inside GROUP BY ALL),
t AS (SELECT park_id, CAST(sum(n_species) AS BIGINT) AS n_total FROM c GROUP BY park_id),
e AS (SELECT pokemon_id, count(*) AS n_anywhere FROM ev GROUP BY pokemon_id),
best AS (
  SELECT park_id, n_total, pokemon_id, n_species,
    n_total * n_anywhere / CAST((SELECT count(*) FROM ev) AS DOUBLE) AS expected
  FROM c JOIN t USING (park_id) JOIN e USING (pokemon_id)
  QUALIFY row_number() OVER (PARTITION BY park_id
    ORDER BY n_species * (SELECT count(*) FROM ev) - n_total * n_anywhere DESC, pokemon_id) = 1
)
SELECT park_id, name, coalesce(n_total, 0) AS n_total, pokemon_id, n_species, expected,
  n_species / CAST(n_total AS DOUBLE) AS share
FROM parks LEFT JOIN best USING (park_id)"""

GYM_TEAM_RUNS = """WITH s AS (SELECT DISTINCT id, batch_id, team_id, name, lat, lon FROM gym_snapshots),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id)
    - row_number() OVER (PARTITION BY id, team_id ORDER BY batch_id) AS run
  FROM s
),
runs AS (
  SELECT id AS gym_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch, team_id, count(*) AS n_snapshots
  FROM marked GROUP BY id, team_id, run
)
SELECT r.gym_id, r.first_batch, r.last_batch, r.team_id, r.n_snapshots,
  r.last_batch = max(r.last_batch) OVER (PARTITION BY r.gym_id) AS is_current, s.name, s.lat, s.lon
FROM runs r JOIN s ON s.id = r.gym_id AND s.batch_id = r.last_batch"""

HOUR_SIGNIFICANCE = f"""WITH {LOADED_SIGHTINGS_CTE},
rows AS (SELECT *, CAST(floor((expire_timestamp % 86400) / 3600) AS INT) AS hourly_date FROM loaded WHERE period IS NOT NULL),
m AS (
  SELECT 'iv100' AS metric, period, hourly_date, count(*) AS n_sightings, count(*) FILTER (WHERE iv = 100) AS n FROM rows GROUP BY ALL
  UNION ALL SELECT 'iv0', period, hourly_date, count(*), count(*) FILTER (WHERE iv = 0) FROM rows GROUP BY ALL
  UNION ALL SELECT 'little_top_1', period, hourly_date, count(*), count(*) FILTER (WHERE little_rank_1 = 1) FROM rows GROUP BY ALL
  UNION ALL SELECT 'great_top_1', period, hourly_date, count(*), count(*) FILTER (WHERE great_rank_1 = 1) FROM rows GROUP BY ALL
  UNION ALL SELECT 'ultra_top_1', period, hourly_date, count(*), count(*) FILTER (WHERE ultra_rank_1 = 1) FROM rows GROUP BY ALL
),
t AS (SELECT metric, period, CAST(sum(n_sightings) AS DOUBLE) AS big_n, CAST(sum(n) AS DOUBLE) AS big_m FROM m GROUP BY ALL),
e AS (SELECT m.*, big_n, big_m, n_sightings * big_m / big_n AS expected FROM m JOIN t USING (metric, period))
SELECT metric, period, hourly_date, n_sightings, n, expected,
  (n - expected) / nullif(sqrt(expected * (1 - big_m / big_n) * (1 - n_sightings / big_n)), 0) AS z
FROM e"""

DAILY_AREA_TOTALS = f"""WITH {LOADED_SIGHTINGS_CTE}, {AREA_CHECK_CTE}, {MEMBERSHIP_CTE},
placed AS (SELECT * FROM in_area UNION ALL SELECT 'Global', * FROM loaded)
SELECT area_name, CAST(make_timestamp(expire_timestamp * 1000000) AS DATE) AS day, pokemon_id, form, count(*) AS count_poke,
  count(level) AS level_n, CAST(sum(level) AS BIGINT) AS level_sum, count(iv) AS iv_n, CAST(sum(iv) AS DECIMAL(15,2)) AS iv_sum,
  sum(lat) AS lat_sum, sum(lon) AS lon_sum, count(*) FILTER (WHERE iv = 100) AS iv_100, count(*) FILTER (WHERE iv = 0) AS iv_0,
  count(*) FILTER (WHERE shiny = 1) AS shinies, count(*) FILTER (WHERE little_rank_1 = 1) AS little_top_1,
  count(*) FILTER (WHERE great_rank_1 = 1) AS great_top_1, count(*) FILTER (WHERE ultra_rank_1 = 1) AS ultra_top_1
FROM placed WHERE expire_timestamp IS NOT NULL GROUP BY ALL"""

# A row counts as soon as its values do, so every copy of an id stands for itself here.
CLOSED_AREA_HOURS = f"""WITH raw_rows AS (
  SELECT *, expire_timestamp - expire_timestamp % 3600 AS hour_start, row_number() OVER () AS row_id FROM sightings
  WHERE atk_iv IS NOT NULL AND expire_timestamp IS NOT NULL
),
loaded AS (
  SELECT row_id AS id, id AS sighting, lat, lon, hour_start, round((atk_iv + def_iv + sta_iv) * 100 / 45, 2) = 100 AS perfect
  FROM raw_rows WHERE updated < hour_start + 7200 AND hour_start + 7200 <= (SELECT max(updated) FROM sightings)
), {AREA_CHECK_CTE}, {MEMBERSHIP_CTE}
SELECT area_name, hour_start, count(DISTINCT sighting) AS n_sightings, count(DISTINCT sighting) FILTER (WHERE perfect) AS n_iv100
FROM in_area GROUP BY ALL"""
