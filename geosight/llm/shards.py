"""Contiguous shards of nearly equal size in bytes, from global prefix sums.

The rows keep the order in which they are read.  Each partition reports its
total; running totals over the partitions give each one its offset, and a
running sum inside the partition gives every row its place in the whole.
Cutting that line at equal targets yields the shards.  No task sees more
than one input partition, whatever the keys or texts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosight.sources.storage import written_once


SHARDS = 16


def balanced_shards(rows: DataFrame, size: str = "size", shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    ``size`` names a column of positive sizes; shards differ by at most the
    size of one row.  The given rows are written once to the shared folder, so
    pass only the columns that the assignment should carry.  Columns named
    ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = written_once(rows.select(*names, F.monotonically_increasing_id().alias("_at")), "shards")
    # The upper bits of the id number the partition, the lower ones the row in it.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    totals = placed.groupBy("_part").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows"), F.sum("bytes").over(every).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_at")
    # One row per partition, so the offsets can always be broadcast.
    line = placed.withColumns({
        "_end": F.sum(size).over(inside), "_row": F.row_number().over(inside),
    }).join(F.broadcast(offsets), "_part")
    # A row belongs to the shard that holds the middle of its bytes.
    middle = 2 * (F.col("_bytes") + F.col("_end")) - F.col(size)
    cut = line.select(
        *names, (F.col("_rows") + F.col("_row") - 1).alias("_row"),
        F.least(F.lit(shards - 1), F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("_total")))).cast("int")
        .alias("shard"),
    )
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(*names, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document by its UTF-8 bytes plus one; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(rows, "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
