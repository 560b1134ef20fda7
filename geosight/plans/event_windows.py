"""Event dates from the sightings themselves: stretches of hours far busier than is usual at their time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import OBSERVED_END, OBSERVED_START
from geosight.plans.sightings import load_from


def busy_stretches(loaded: DataFrame, start: int = OBSERVED_START, end: int = OBSERVED_END,
                   factor: float = 2.0) -> DataFrame:
    """Unbroken runs of clock hours with over ``factor`` times the median count of their hour of day.

    Sightings are counted by hour first, so the windows run over the hours
    of the observed span only, of which there are 8,766 in a year.
    """
    counts = (
        loaded.where((F.col("expire_timestamp") >= start) & (F.col("expire_timestamp") < end))
        .groupBy(F.floor(F.col("expire_timestamp") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    )
    hours = loaded.sparkSession.range(start // 3600, end // 3600).withColumnRenamed("id", "hour")
    usual = F.median("n").over(Window.partitionBy(F.col("hour") % 24))
    busy = (
        hours.join(counts, "hour", "left").withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("usual", usual).where(F.col("n") > factor * F.col("usual"))
    )
    # Within a run, hour and row number grow together.
    run = F.col("hour") - F.row_number().over(Window.orderBy("hour"))
    return busy.withColumn("run", run).groupBy("run").agg(
        (F.min("hour") * 3600).alias("start_timestamp"), ((F.max("hour") + 1) * 3600).alias("end_timestamp"),
        F.count(F.lit(1)).alias("n_hours"), F.sum("n").alias("sightings"), F.sum("usual").alias("usual_sightings"),
    ).drop("run")


def find_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours with more than twice the usual sightings, so that event dates need not be known."""
    return busy_stretches(load_from(spark, data_dir, ("expire_timestamp",)))
