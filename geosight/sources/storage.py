"""Small helpers over the Hadoop file system Spark writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosight.config import new_run_dir


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, for plans that use it more than once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """(file system, path) as Spark's JVM sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark resolves it to."""
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, p = _located(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty file, if there is none."""
    fs, p = _located(spark, path)
    fs.createNewFile(p)
