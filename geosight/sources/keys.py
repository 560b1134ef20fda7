"""Stored keys of tables that are loaded insert-if-absent.

Beside such a table lies a narrow one with its keys, bucketed by key.  A load
looks its rows up there: only the new rows are shuffled, into the buckets, and
the stored keys are read where they lie, however wide the table itself is and
however it is partitioned.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.sources.storage import list_names, path_exists, touch

LOAD = "_load"


class KeyTable:
    """The keys of the table at ``table``, each with the number of the load that stored it.

    The keys lie in ``<table>_keys/<generation>-<buckets>``.  They are built
    from the table where they are missing, and again, as a new generation,
    after a load that stopped half-way.  ``buckets`` counts for a new
    generation; it defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, table: str, key: str, key_type: str = "string",
                 load_column: str | None = None, buckets: int | None = None):
        self.spark, self.table, self.key, self.key_type, self.load_column = spark, table, key, key_type, load_column
        self.root = f"{table.rstrip('/')}_keys"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        complete = [n for n in list_names(spark, self.root)
                    if n[:1].isdigit() and path_exists(spark, f"{self.root}/{n}/_SUCCESS")]
        self.folder = max(complete, key=lambda n: int(n.split("-")[0]), default=None)
        loads = [n for n in list_names(spark, f"{self.root}/loads")]
        unfinished = sum(n.endswith("started") for n in loads) > sum(n.endswith("stored") for n in loads)
        if self.folder is None or unfinished:
            self._rebuild()
            for n in loads:
                touch(spark, f"{self.root}/loads/{n.replace('started', 'stored')}")

    def _catalogued(self) -> str:
        """Name under which Spark knows the current generation as a bucketed table."""
        path = f"{self.root}/{self.folder}"
        name = f"geosight_keys_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (`{self.key}` {self.key_type}, {LOAD} BIGINT) USING parquet "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.folder.split('-')[1]} BUCKETS "
            f"LOCATION '{path}'")
        return name

    def _rebuild(self) -> None:
        taken = [int(n.split("-")[0]) for n in list_names(self.spark, self.root) if n[:1].isdigit()]
        self.folder = f"{max(taken, default=-1) + 1}-{self.buckets}"
        schema = f"`{self.key}` {self.key_type}" + (f", {self.load_column} bigint" if self.load_column else "")
        stored = self.spark.createDataFrame([], schema)
        if path_exists(self.spark, self.table):
            stored = self.spark.read.schema(schema).parquet(self.table)
        self._append(stored.select(self.key, F.col(self.load_column) if self.load_column else F.lit(-1)))

    def _append(self, rows: DataFrame) -> None:
        name, buckets = self._catalogued(), int(self.folder.split("-")[1])
        # Dealt out as the buckets are, every task writes one file.
        rows.repartition(buckets, self.key).write.insertInto(name)
        self.spark.catalog.refreshTable(name)

    def stored(self, but_load: int | None = None) -> DataFrame:
        """The stored keys, without those of load ``but_load``."""
        keys = self.spark.table(self._catalogued())
        return (keys if but_load is None else keys.where(F.col(LOAD) != but_load)).select(self.key)

    def absent(self, rows: DataFrame, but_load: int | None = None) -> DataFrame:
        """The ``rows`` whose key isn't stored yet."""
        return rows.join(self.stored(but_load), self.key, "left_anti")

    def add(self, rows: DataFrame, load: int) -> None:
        """Stores the keys of ``rows`` as those of load number ``load``."""
        self._append(rows.select(self.key, F.lit(load).cast("bigint")))

    def start_load(self) -> int:
        """Notes that a load begins to store rows; returns its number."""
        load = sum(n.endswith("started") for n in list_names(self.spark, f"{self.root}/loads"))
        touch(self.spark, f"{self.root}/loads/{load}-started")
        return load

    def end_load(self, load: int) -> None:
        """Notes that the rows of a load and their keys are stored."""
        touch(self.spark, f"{self.root}/loads/{load}-stored")
