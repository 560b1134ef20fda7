"""Readers for the exchange files around the warehouse: areas CSV, name dictionary JSON,
and relational sources over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosight.sources.schemas import GEOFENCE_AREAS


def read_areas_csv(spark: SparkSession, path: str) -> DataFrame:
    """Areas file: header CSV ``AreaName,Coordinates`` with the ring quoted (it holds commas)."""
    return (
        spark.read.schema(GEOFENCE_AREAS)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .csv(path)
    )


def read_name_json(spark: SparkSession, path: str) -> DataFrame:
    """Name dictionary stored as one JSON object ``{"1": "Name", ...}``: (species_key, name) rows.

    Each file is read whole (one object per file) and exploded, so files are
    parsed in parallel and no row count passes through the driver.
    """
    text = spark.read.text(path, wholetext=True)
    names = F.from_json("value", "map<string,string>")
    return text.select(F.explode(names).alias("species_key", "name"))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ``partitions`` ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Append (by default) rows to a relational table over JDBC."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
