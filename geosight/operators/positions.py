"""Positions in a sorted table, without any task seeing the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosight.sources.storage import written_once

#: ``monotonically_increasing_id`` holds the partition above this bit and the row within it below.
ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``position``, counted from 1 in ``order``.

    The rows are split into ranges of ``order`` and sorted within each; the
    sizes of the ranges before a row's own give its offset.  The sorted rows
    are written once, since ranges drawn a second time could differ.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    placed = written_once(ranged.withColumn("_place", F.monotonically_increasing_id()), "positions")
    placed = placed.withColumn("_range", F.shiftright("_place", ROW_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_range").withColumn(
        "position", F.col("_offset") + within + 1).drop("_range", "_offset", "_place")
