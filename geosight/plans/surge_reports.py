"""Hour-of-day activity reports ("surge") and the event-versus-normal comparison.

Hours are hours of ``expire_timestamp``; all dates fold into the same 24
hours, and hours without a matching sighting are absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EVENT, NON_EVENT, EventWindow, new_run_dir
from geosight.functions.time import local_hour, period_filter, utc_hour
from geosight.operators.surge import METRICS, all_metrics_by_hour, hourly_series, metric_predicate
from geosight.plans.sightings import load_from
from geosight.sources.reports import read_surge_report, write_surge_reports

SURGE_COLUMNS = ("iv", "little_rank_1", "great_rank_1", "ultra_rank_1", "expire_timestamp")


def surge_series(loaded: DataFrame, metric: str, period: str,
                 window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """(hourly_date, <metric>) for one metric and period."""
    rows = loaded.where(period_filter(period, "expire_timestamp", window))
    return hourly_series(rows, metric)


def surge_all(loaded_with_period: DataFrame) -> DataFrame:
    """(metric, period, hourly_date, n) for all metrics and both periods in one pass."""
    return all_metrics_by_hour(loaded_with_period.where(F.col("period").isNotNull()))


def _series_job(spark: SparkSession, data_dir: str, metric: str, period: str, reports: str | None) -> DataFrame:
    """Save one series below ``reports`` (a new folder by default) under its metric and period, and read it back."""
    series = surge_series(load_from(spark, data_dir, SURGE_COLUMNS), metric, period)
    path = reports or new_run_dir(spark, "surge")
    write_surge_reports(series.select(
        F.lit(metric).alias("metric"), F.lit(period).alias("period"), "hourly_date", F.col(metric).alias("n")),
        path, keep_others=True)
    return read_surge_report(spark, path, metric, period)


def surge_iv100_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of perfect (iv 100) sightings during the event."""
    return _series_job(spark, data_dir, "iv100", EVENT, reports)


def surge_iv100_non_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of perfect (iv 100) sightings outside the event."""
    return _series_job(spark, data_dir, "iv100", NON_EVENT, reports)


def surge_iv0_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of zero-score (iv 0) sightings during the event."""
    return _series_job(spark, data_dir, "iv0", EVENT, reports)


def surge_iv0_non_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of zero-score (iv 0) sightings outside the event."""
    return _series_job(spark, data_dir, "iv0", NON_EVENT, reports)


def surge_little_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of little-league rank-one sightings during the event."""
    return _series_job(spark, data_dir, "little_top_1", EVENT, reports)


def surge_little_non_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of little-league rank-one sightings outside the event."""
    return _series_job(spark, data_dir, "little_top_1", NON_EVENT, reports)


def surge_great_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of great-league rank-one sightings during the event."""
    return _series_job(spark, data_dir, "great_top_1", EVENT, reports)


def surge_great_non_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of great-league rank-one sightings outside the event."""
    return _series_job(spark, data_dir, "great_top_1", NON_EVENT, reports)


def surge_ultra_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of ultra-league rank-one sightings during the event."""
    return _series_job(spark, data_dir, "ultra_top_1", EVENT, reports)


def surge_ultra_non_event(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Hourly profile of ultra-league rank-one sightings outside the event."""
    return _series_job(spark, data_dir, "ultra_top_1", NON_EVENT, reports)


def surge_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five hourly metrics for both periods as one long table."""
    return surge_all(load_from(spark, data_dir, SURGE_COLUMNS + ("period",)))


def hourly_profile(loaded_with_period: DataFrame, tz: str) -> DataFrame:
    """(period, hour_of_day, n_sightings, n_iv100) with hours in local time of ``tz``."""
    return (
        loaded_with_period.where(F.col("period").isNotNull())
        .groupBy("period", local_hour("expire_timestamp", tz).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_sightings"), F.count_if(F.col("iv") == 100).alias("n_iv100"))
    )


def hourly_profile_local(spark: SparkSession, data_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Hour-of-day activity per period in local time (default Europe/Berlin)."""
    loaded = load_from(spark, data_dir, ("iv", "expire_timestamp", "period"))
    return hourly_profile(loaded, tz)


def period_comparison(loaded_with_period: DataFrame, window: EventWindow = DEFAULT_WINDOW,
                      scope: Sequence[str] = ()) -> DataFrame:
    """Each species group's sightings per exposed hour in both periods, and the uplift, within each ``scope``.

    The event covers some hours of the day more often than others, so raw
    counts are divided by the hours each period was observed.
    """
    is_lf, is_ne = F.col("period") == EVENT, F.col("period") == NON_EVENT
    iv100 = F.col("iv") == 100
    grouped = (
        loaded_with_period.where(F.col("period").isNotNull())
        .groupBy(*scope, "pokemon_id", "form")
        .agg(
            F.count_if(is_lf).alias("lf_count"),
            F.count_if(is_ne).alias("ne_count"),
            F.count_if(is_lf & iv100).alias("lf_iv100"),
            F.count_if(is_ne & iv100).alias("ne_iv100"),
        )
    )
    lf_rate = F.col("lf_count") / F.lit(window.event_hours)
    ne_rate = F.col("ne_count") / F.lit(window.non_event_hours)
    return grouped.select(
        *scope, "pokemon_id", "form", "lf_count", "ne_count",
        lf_rate.alias("lf_per_hour"),
        ne_rate.alias("ne_per_hour"),
        F.when(F.col("ne_count") > 0, lf_rate / ne_rate).alias("uplift"),
        "lf_iv100", "ne_iv100",
    )


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event against non-event sightings per exposed hour for every species group."""
    loaded = load_from(spark, data_dir, ("pokemon_id", "form", "iv", "expire_timestamp", "period"))
    return period_comparison(loaded)


def hour_significance(loaded_with_period: DataFrame) -> DataFrame:
    """How far each hour's count of a metric is from its share of all sightings, in standard deviations (``z``).

    If a metric's M sightings were drawn from the N of its period at random,
    an hour with n_sightings would get n_sightings * M / N of them.
    """
    hours = loaded_with_period.where(F.col("period").isNotNull()).groupBy("period", utc_hour().alias("hourly_date")).agg(
        F.count(F.lit(1)).alias("n_sightings"), *[F.count_if(metric_predicate(m)).alias(m) for m in METRICS])
    series = hours.unpivot(["period", "hourly_date", "n_sightings"], list(METRICS), "metric", "n")
    whole = Window.partitionBy("metric", "period")
    share = F.sum("n").over(whole) / F.sum("n_sightings").over(whole)
    part = F.col("n_sightings") / F.sum("n_sightings").over(whole)
    expected = F.col("n_sightings") * F.sum("n").over(whole) / F.sum("n_sightings").over(whole)
    deviation = F.sqrt(F.col("expected") * (1 - F.col("share")) * (1 - F.col("part")))
    return series.withColumns({"expected": expected, "share": share, "part": part}).select(
        "metric", "period", "hourly_date", "n_sightings", "n", "expected",
        F.try_divide(F.col("n") - F.col("expected"), deviation).alias("z"))


def surge_hour_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the day at which top sightings are really more or less frequent than chance explains."""
    return hour_significance(load_from(spark, data_dir, (*SURGE_COLUMNS, "period")))
