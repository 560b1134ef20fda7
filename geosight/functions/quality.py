"""Quality score (IV) and league rank-one flags of a sighting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosight.sources.schemas import LEAGUES

# Entries are read as text, so that an array may mix objects with other values.
_ENTRY = "array<string>"
PVP_SCHEMA = "struct<" + ", ".join(f"{league}: {_ENTRY}" for league in LEAGUES) + ">"
_STRICT = {"allowSingleQuotes": "false"}


def _only_value(text: Column, schema: str) -> Column:
    """The JSON value that the whole text consists of, NULL when anything follows it.

    The parser stops after the first value, so the text is read as the
    content of an array that must hold exactly one element.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", _STRICT)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def iv_score(atk: str = "atk_iv", defense: str = "def_iv", sta: str = "sta_iv") -> Column:
    """Quality 0-100: ``round((atk + def + sta) * 100 / 45, 2)`` as ``decimal(5,2)``.

    Computed in decimals so sums over it are exact and order-independent.
    NULL when any of the three stats is NULL.
    """
    total = (F.col(atk) + F.col(defense) + F.col(sta)).cast("decimal(10,0)")
    return F.round(total * F.lit(100) / F.lit(45), 2).cast("decimal(5,2)")


def parse_pvp(pvp: Column | str = "pvp") -> Column:
    """Parse the pvp JSON document; anything that is not a JSON object yields NULL leagues."""
    col = F.col(pvp) if isinstance(pvp, str) else pvp
    return _only_value(col, PVP_SCHEMA)


def rank_value(entry: Column) -> Column:
    """The ``competition_rank`` of one league entry as a double, NULL when absent or not numeric."""
    return F.get_json_object(entry, "$.competition_rank").try_cast("double")


def rank_one_flag(parsed: Column, league: str) -> Column:
    """1 when the league array holds an entry ranked 1, else 0 (never NULL)."""
    hit = F.exists(parsed[league], lambda e: rank_value(e) == F.lit(1.0))
    return F.coalesce(hit, F.lit(False)).cast("int")


def rank_one_flags(pvp: Column | str = "pvp") -> dict[str, Column]:
    """``{league}_rank_1`` columns for the three leagues, from one parse of the document."""
    parsed = parse_pvp(pvp)
    return {f"{league}_rank_1": rank_one_flag(parsed, league) for league in LEAGUES}


def pvp_entries(pvp: Column | str = "pvp") -> Column:
    """Array of ``(league, position, competition_rank)`` over all league entries.

    Positions count from 1 within each league's array; exploding this array gives
    one row per entry.
    """
    parsed = parse_pvp(pvp)
    parts = [F.transform(F.coalesce(parsed[lg], F.array().cast(_ENTRY)), _tag_entry(lg)) for lg in LEAGUES]
    return F.concat(*parts)


def _tag_entry(league: str):
    def tag(e: Column, i: Column) -> Column:
        return F.struct(
            F.lit(league).alias("league"),
            (i + 1).cast("int").alias("position"),
            rank_value(e).alias("competition_rank"),
        )
    return tag


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (NULL text gives NULL)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.isNotNull(), F.coalesce(_only_value(col, "string").startswith("{"), F.lit(False))
                  & F.ltrim(col).startswith("{"))
