"""Loaded sightings: the warehouse view of the raw extract.

A sighting is loaded when it carries encounter data (``atk_iv`` not NULL);
of several copies of one ``id`` the one with the smallest ``updated`` is
kept, as an insert-if-absent load stores the first copy it sees.  The
quality score ``iv`` and the three league flags are derived per row before
the deduplication shuffle, so the wide ``pvp`` document never crosses it
unless asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EventWindow
from geosight.functions.quality import iv_score, parse_pvp, rank_one_flag, rank_one_flags
from geosight.functions.time import period_of
from geosight.operators.dedup import first_by_key
from geosight.sources.schemas import FLAG_COLUMNS, LEAGUES, SIGHTING_COLUMNS
from geosight.sources.tables import read_sightings

WAREHOUSE_COLUMNS = SIGHTING_COLUMNS + ("iv",) + FLAG_COLUMNS

# Which copy of an id is kept: the smallest ``updated``.  Copies that tie on it
# (an inconsistent source) are ordered by a 64-bit hash of these columns, so the
# choice is the same on every run and in every job, while the shuffle carries
# one extra long instead of the columns themselves.  Copies that agree in all of
# these are taken as equal; the wide league document is left out, as every
# narrow report would have to read it.
TIE_COLUMNS = (
    "pokemon_id", "form", "cp", "atk_iv", "def_iv", "sta_iv", "level", "expire_timestamp",
    "spawn_id", "lat", "lon", "shiny", "weight", "height", "size",
)
COPY_ORDER = ("updated", "_tie")


def tie_hash() -> Column:
    return F.xxhash64(*[F.col(c) for c in TIE_COLUMNS])


def winning_copies(raw: DataFrame) -> DataFrame:
    """The raw row kept for each id among encountered rows (all raw columns)."""
    enc = raw.where(F.col("atk_iv").isNotNull()).withColumn("_tie", tie_hash())
    return first_by_key(enc, "id", list(COPY_ORDER)).drop("_tie")

# Columns the species and surge reports need.
REPORT_COLUMNS = (
    "pokemon_id", "form", "level", "iv", "shiny", *FLAG_COLUMNS, "lat", "lon", "expire_timestamp",
)


def derived_columns(window: EventWindow = DEFAULT_WINDOW) -> dict[str, Column]:
    """Per-row derivations available to :func:`loaded_sightings`."""
    return {"iv": iv_score(), **rank_one_flags("pvp"), "period": period_of("expire_timestamp", window)}


def loaded_sightings(raw: DataFrame, columns: Sequence[str] | None = None,
                     window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per id of the encountered raw rows, with the requested columns.

    ``columns`` may name any raw column and ``iv``, ``{league}_rank_1`` or
    ``period``; default is the 27 warehouse columns.
    """
    wanted = list(columns or WAREHOUSE_COLUMNS)
    derived = derived_columns(window)
    flags = [c for c in wanted if c in FLAG_COLUMNS]
    enc = raw.where(F.col("atk_iv").isNotNull())
    if flags:
        # Parse the document once into its own column; the flags then read it
        # instead of each re-parsing the JSON text.
        enc = enc.withColumn("_pvp", parse_pvp("pvp"))
        derived.update({f"{lg}_rank_1": rank_one_flag(F.col("_pvp"), lg) for lg in LEAGUES})
    exprs = [derived[c].alias(c) if c in derived else F.col(c) for c in wanted if c != "id"]
    enriched = enc.select("id", F.col("updated").alias("_updated"), tie_hash().alias("_tie"), *exprs)
    winners = first_by_key(enriched, "id", ["_updated", "_tie"])
    return winners.select(*wanted)


def load_from(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
              window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """:func:`loaded_sightings` over the raw ``sightings`` table of ``data_dir``."""
    return loaded_sightings(read_sightings(spark, data_dir), columns, window)
