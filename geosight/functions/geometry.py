"""Ring parsing, validation and planar point-in-polygon tests as column expressions.

A ring is an ``array<struct<lat, lon, lat_text, lon_text>>`` in file order,
closing vertex included.  Containment is planar with x = latitude and
y = longitude; points on an edge or vertex are outside.  The test is a
crossing-parity count written with array higher-order functions, with no
division, so it is exact for exactly representable coordinates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the areas file: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

VERTEX_TYPE = "struct<lat: double, lon: double, lat_text: string, lon_text: string>"
EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"

EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column) -> Column:
    """Trim all leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def vertex_tokens(coordinates: Column | str) -> Column:
    """``array<array<string>>``: comma-separated vertices split on runs of white space."""
    parts = F.split(strip(_col(coordinates)), ",")
    return F.transform(parts, lambda p: F.split(strip(p), r"\s+"))


def _is_pair(tokens: Column) -> Column:
    first, second = F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(2))
    return F.coalesce(
        (F.size(tokens) == 2) & first.rlike(NUMBER_PATTERN) & second.rlike(NUMBER_PATTERN), F.lit(False)
    )


def ring_from_tokens(tokens: Column | str) -> Column:
    """Vertices ``(lat, lon, lat_text, lon_text)`` from :func:`vertex_tokens` output."""
    def vertex(t: Column) -> Column:
        lat, lon = F.try_element_at(t, F.lit(1)), F.try_element_at(t, F.lit(2))
        return F.struct(
            lat.try_cast("double").alias("lat"),
            lon.try_cast("double").alias("lon"),
            lat.alias("lat_text"),
            lon.alias("lon_text"),
        )

    return F.transform(_col(tokens), vertex)


def ring_reason(coordinates: Column | str, tokens: Column | str, ring: Column | str) -> Column:
    """First failed rule, NULL when valid: ``null_ring`` (NULL or blank), ``non_numeric``
    (a vertex is not two numbers), ``too_few_vertices`` (fewer than 4 including the
    closing one), ``not_closed`` (first and last vertex differ numerically)."""
    coords, toks, r = _col(coordinates), _col(tokens), _col(ring)
    blank = coords.isNull() | (strip(coords) == F.lit(""))
    first, last = F.element_at(r, 1), F.element_at(r, -1)
    closed = (first["lat"] == last["lat"]) & (first["lon"] == last["lon"])
    return (
        F.when(blank, F.lit("null_ring"))
        .when(~F.forall(toks, _is_pair), F.lit("non_numeric"))
        .when(F.size(r) < 4, F.lit("too_few_vertices"))
        .when(~closed, F.lit("not_closed"))
    )


def ring_check(coordinates: Column | str) -> Column:
    """Struct ``(reason, ring)`` for an areas-file ``Coordinates`` value.

    ``ring`` is NULL when the text is blank or not numeric.  For whole tables
    prefer adding tokens and ring as columns first (see
    ``geosight.operators.geofence.validate_areas``) so they are parsed once.
    """
    coords = _col(coordinates)
    tokens = vertex_tokens(coords)
    ring = ring_from_tokens(tokens)
    reason = ring_reason(coords, tokens, ring)
    usable = F.when(reason.isNull() | reason.isin("too_few_vertices", "not_closed"), ring)
    return F.struct(reason.alias("reason"), usable.alias("ring"))


def ring_edges(ring: Column | str) -> Column:
    """Consecutive vertex pairs of a closed ring as ``array<struct<x1, y1, x2, y2>>``."""
    r = _col(ring)
    return F.transform(
        F.slice(r, 1, F.size(r) - 1),
        lambda v, i: F.struct(
            v["lat"].alias("x1"),
            v["lon"].alias("y1"),
            F.element_at(r, i + 2)["lat"].alias("x2"),
            F.element_at(r, i + 2)["lon"].alias("y2"),
        ),
    )


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def crosses(e: Column, x: Column, y: Column) -> Column:
    """The ray from (x, y) towards +x crosses edge ``e`` (half-open in y)."""
    straddles = (e["y1"] > y) != (e["y2"] > y)
    return straddles & ((_cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """(x, y) lies on the closed segment ``e``."""
    return (
        (_cross(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    )


def strictly_inside(edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """Odd number of crossings and on no edge; NULL coordinates are outside."""
    ed, px, py = _col(edges), _col(x), _col(y)
    n_cross = F.size(F.filter(ed, lambda e: crosses(e, px, py)))
    touching = F.exists(ed, lambda e: on_edge(e, px, py))
    inside = (F.pmod(n_cross, F.lit(2)) == 1) & ~touching
    return F.coalesce(inside & px.isNotNull() & py.isNotNull(), F.lit(False))


def edges_near_cell(edges: Column, x_lo: Column, y_lo: Column, y_hi: Column) -> Column:
    """Edges that can matter for a point in the cell ``[x_lo, .) x [y_lo, y_hi)``.

    A crossing or touch needs the edge's y-range to meet the cell's and the
    edge to reach at least ``x_lo``; all other edges are dropped so each
    candidate test scans a handful of edges instead of the whole ring.
    """
    return F.filter(
        edges,
        lambda e: (F.least(e["y1"], e["y2"]) <= y_hi)
        & (F.greatest(e["y1"], e["y2"]) >= y_lo)
        & (F.greatest(e["x1"], e["x2"]) >= x_lo),
    )


def web_mercator_pixels(lat: Column | str, lon: Column | str, zoom: int = 10, tile: int = 256) -> tuple[Column, Column]:
    """Global pixel coordinates (px, py) at ``zoom`` for 256-pixel tiles."""
    size = float(tile * (2 ** zoom))
    la, lo = _col(lat), _col(lon)
    rad = F.radians(la)
    px = (lo + F.lit(180.0)) / F.lit(360.0) * F.lit(size)
    py = (F.lit(1.0) - F.ln(F.tan(rad) + F.lit(1.0) / F.cos(rad)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(size)
    return px, py


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
