"""Idempotent foreachBatch sink for insert-if-absent streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geosight.operators.dedup import first_by_key
from geosight.sources.keys import KeyTable
from geosight.sources.storage import path_exists

BATCH_COLUMN = "_micro_batch"


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the partition of micro-batch ``batch_id``, replacing any earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(table)
    )


def with_batch(schema: StructType) -> StructType:
    """``schema`` with the number of the micro-batch, which is the partition column, at its end."""
    return StructType([*(f for f in schema if f.name != BATCH_COLUMN), StructField(BATCH_COLUMN, LongType())])


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All stored rows with the number of their micro-batch; a table that holds no row yet is empty."""
    return spark.read.schema(with_batch(schema)).parquet(table)


class InsertIfAbsent:
    """foreachBatch sink: keep one row per key (first by ``order``) and store only new keys.

    ``prepare`` turns the raw micro-batch into candidate rows (filters,
    derived columns).  Keys stored by earlier micro-batches win over any later
    copy, so the first arriving copy is kept.  With ``look_up`` off, the
    stream itself must not repeat a key.

    A partition appears in one piece and is never written again, so other
    streams can follow the table.
    """

    def __init__(self, table: str, key: str, order: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame], look_up: bool = True):
        self.table = table
        self.key = key
        self.order = list(order)
        self.prepare = prepare
        self.look_up = look_up

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = first_by_key(self.prepare(batch), self.key, self.order)
        keys = None
        if self.look_up:
            keys = KeyTable(spark, self.table, self.key, rows.schema[self.key].dataType.simpleString(), BATCH_COLUMN)
        if not path_exists(spark, f"{self.table}/{BATCH_COLUMN}={batch_id}"):
            write_batch_partition(keys.absent(rows, batch_id) if keys else rows, self.table, batch_id)
        if keys:
            stored = read_batches(spark, self.table, rows.schema).where(F.col(BATCH_COLUMN) == batch_id)
            keys.add(stored, batch_id)
