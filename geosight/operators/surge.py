"""Hour-of-day surge counts of the five quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosight.functions.time import utc_hour

# Metric name -> (column, value counted) on an enriched sighting.  The names
# are also the column headers of the single-metric series.
METRICS: dict[str, tuple[str, int]] = {
    "iv100": ("iv", 100),
    "iv0": ("iv", 0),
    "little_top_1": ("little_rank_1", 1),
    "great_top_1": ("great_rank_1", 1),
    "ultra_top_1": ("ultra_rank_1", 1),
}


def metric_predicate(metric: str) -> Column:
    check_metric(metric)
    column, value = METRICS[metric]
    return F.col(column) == value


def check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")


def hourly_series(df: DataFrame, metric: str, expire: str = "expire_timestamp") -> DataFrame:
    """(hourly_date, <metric>) for rows meeting the metric; empty hours are absent."""
    check_metric(metric)
    return (
        df.where(metric_predicate(metric))
        .groupBy(utc_hour(expire).alias("hourly_date"))
        .agg(F.count(F.lit(1)).alias(metric))
    )


def all_metrics_by_hour(df: DataFrame, expire: str = "expire_timestamp") -> DataFrame:
    """(metric, period, hourly_date, n) for all metrics in one pass; zero counts dropped.

    Expects a ``period`` column.  One aggregation computes the five counters
    per (period, hour); the result is unpivoted to long form.
    """
    return long_metrics(metrics_by_hour(df, expire))


def metrics_by_hour(df: DataFrame, expire: str = "expire_timestamp") -> DataFrame:
    """(period, hourly_date, one counter per metric); the rows may be a stream."""
    return df.groupBy("period", utc_hour(expire).alias("hourly_date")).agg(
        *[F.count_if(metric_predicate(name)).alias(name) for name in METRICS]
    )


def long_metrics(wide: DataFrame) -> DataFrame:
    """:func:`metrics_by_hour` with one row per metric, without zero counts."""
    long = wide.unpivot(["period", "hourly_date"], list(METRICS), "metric", "n")
    return long.where(F.col("n") > 0).select("metric", "period", "hourly_date", "n")
