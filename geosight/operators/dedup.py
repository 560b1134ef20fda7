"""Keyed deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
                 descending: bool = False) -> DataFrame:
    """Keep one row per key: the one first in ``order`` (smallest, or largest when ``descending``).

    Written as ``row_number() ... = 1`` so Spark adds a map-side group limit
    before the shuffle: a key repeated millions of times is cut to one row per
    input partition before it moves, and the final pick is deterministic
    whenever the order columns break ties.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
