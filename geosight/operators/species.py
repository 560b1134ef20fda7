"""Species statistics: per-group counts, means, conditional counts, rates and shares.

All aggregates are partial (map-side) aggregates, so a species holding a
large share of the rows is combined before the shuffle.  Shares are computed
afterwards over the small grouped result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosight.sources.schemas import LEAGUES

GROUP_KEYS = ("pokemon_id", "form")

# (count column, rate column, source column, value counted) for the six conditional counters.
COUNTERS = (
    ("iv_100", "iv100_percentage", "iv", 100),
    ("iv_0", "iv0_percentage", "iv", 0),
    ("shinies", "shiny_odds", "shiny", 1),
) + tuple((f"{lg}_top_1", f"{lg}_top1_percentage", f"{lg}_rank_1", 1) for lg in LEAGUES)

AREA_REPORT_COLUMNS = (
    "pokemon_id", "form", "count_poke", "percentage", "avg_level", "avg_iv", "avg_lat", "avg_lon",
    "iv_100", "iv100_percentage", "iv_0", "iv0_percentage", "shinies", "shiny_odds",
    "little_top_1", "little_top1_percentage", "great_top_1", "great_top1_percentage",
    "ultra_top_1", "ultra_top1_percentage",
)
GLOBAL_REPORT_COLUMNS = tuple(c for c in AREA_REPORT_COLUMNS if c not in ("avg_lat", "avg_lon"))

SHARE_OF_TOTAL = "total"
SHARE_OF_GROUPS = "group_count"


def _rate(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double"), total) * F.lit(100.0)


def species_aggregates(df: DataFrame, scope: Sequence[str], with_position: bool = True) -> DataFrame:
    """Group by ``scope + (pokemon_id, form)``: counts, means and the six counters.

    Expects columns pokemon_id, form, level, iv, shiny, the three
    ``{league}_rank_1`` flags and, when ``with_position``, lat and lon.
    """
    aggs = [
        F.count("pokemon_id").alias("count_poke"),
        F.avg("level").alias("avg_level"),
        F.try_divide(F.sum("iv").cast("double"), F.count("iv")).alias("avg_iv"),
    ]
    if with_position:
        aggs += [F.avg("lat").alias("avg_lat"), F.avg("lon").alias("avg_lon")]
    aggs += [F.count_if(F.col(src) == value).alias(name) for name, _, src, value in COUNTERS]
    return df.groupBy(*scope, *GROUP_KEYS).agg(*aggs)


def add_rates(groups: DataFrame) -> DataFrame:
    """Each counter as a percentage of ``count_poke`` (NULL when the count is 0)."""
    return groups.withColumns({rate: _rate(F.col(name), F.col("count_poke")) for name, rate, _, _ in COUNTERS})


def add_share(groups: DataFrame, scope: Sequence[str], share: str = SHARE_OF_TOTAL) -> DataFrame:
    """``percentage`` of each group within its scope.

    ``total`` divides by the summed ``count_poke`` of the scope;
    ``group_count`` divides by the number of groups in the scope, which is
    how the non-event and global reports have always been computed.

    The window runs over already grouped rows (at most one per species and
    form per scope), so even an unpartitioned global window stays small.
    """
    w = Window.partitionBy(*scope) if scope else Window.partitionBy()
    if share == SHARE_OF_TOTAL:
        denom = F.sum("count_poke").over(w)
    elif share == SHARE_OF_GROUPS:
        denom = F.count("pokemon_id").over(w)
    else:
        raise ValueError(f"unknown share {share!r}")
    return groups.withColumn("percentage", _rate(F.col("count_poke"), denom))


def species_report(df: DataFrame, scope: Sequence[str], share: str, with_position: bool) -> DataFrame:
    """Aggregates, rates and share, in report column order after the scope columns."""
    groups = add_share(add_rates(species_aggregates(df, scope, with_position)), scope, share)
    cols = AREA_REPORT_COLUMNS if with_position else GLOBAL_REPORT_COLUMNS
    return groups.select(*scope, *cols)
