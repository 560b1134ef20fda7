"""What each area is good for: species that an event brought there, and the best places and hours to meet a species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EVENT, EventWindow
from geosight.functions.time import utc_hour
from geosight.operators.geofence import assign_areas
from geosight.plans.sightings import load_from
from geosight.plans.surge_reports import period_comparison
from geosight.sources.tables import read_areas


def area_uplift(pairs: DataFrame, window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """Species of each area in both periods, with their shares of the area's sightings in percent."""
    whole = Window.partitionBy("area_name")

    def share(count: str) -> F.Column:
        return F.try_divide(F.col(count), F.sum(count).over(whole)) * 100

    return period_comparison(pairs, window, ["area_name"]).select(
        "area_name", "pokemon_id", "form", "lf_count", "ne_count", "lf_per_hour", "ne_per_hour", "uplift",
        share("lf_count").alias("lf_share"), share("ne_count").alias("ne_share"), "lf_iv100", "ne_iv100")


def best_places(pairs: DataFrame, k: int = 3, window: EventWindow = DEFAULT_WINDOW) -> DataFrame:
    """The ``k`` pairs of area and UTC hour of day in which a species is seen most often each time the hour comes by."""
    counts = (
        pairs.where(F.col("period").isNotNull())
        .groupBy("period", "pokemon_id", "area_name", utc_hour().alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    event, other = (F.array(*map(F.lit, times)) for times in zip(*map(window.occurrences, range(24))))
    times = F.get(F.when(F.col("period") == EVENT, event).otherwise(other), F.col("hour_of_day"))
    order = Window.partitionBy("period", "pokemon_id").orderBy(F.desc("per_hour"), "area_name", "hour_of_day")
    ranked = counts.withColumn("per_hour", F.try_divide("n", times)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "period", "pokemon_id", "rank", "area_name", "hour_of_day", "n", "per_hour")


def _pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    loaded = load_from(spark, data_dir, ("pokemon_id", "lat", "lon", "period", *columns))
    return assign_areas(loaded.where(F.col("period").isNotNull()), read_areas(spark, data_dir))


def period_uplift_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event against non-event sightings of every species within each area, to see where the event changed them."""
    return area_uplift(_pairs(spark, data_dir, "form", "iv"))


def species_where_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each species is most likely to be met: its three best pairs of area and hour, by period."""
    return best_places(_pairs(spark, data_dir, "expire_timestamp"))


def visit_plan(species_by_area: dict[str, list[int]]) -> list[tuple[int, str, int, list[int], int]]:
    """Steps (number, area, new species, which, species met so far) that meet most new species first.

    Ties go to the first name; the plan ends when no area adds a species.
    """
    met: set[int] = set()
    steps = []
    while species_by_area:
        area = min(species_by_area, key=lambda a: (-len(set(species_by_area[a]) - met), a))
        new = sorted(set(species_by_area[area]) - met)
        if not new:
            break
        met.update(new)
        steps.append((len(steps) + 1, area, len(new), new, len(met)))
    return steps


def area_visit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which to visit areas during the event to meet as many species as early as possible.

    The plan is made from the species of each area, whose number is bounded
    by the areas file and the species dictionary.
    """
    pairs = _pairs(spark, data_dir).where(F.col("period") == EVENT)
    areas = pairs.groupBy("area_name").agg(F.collect_set("pokemon_id").alias("species")).collect()
    return spark.createDataFrame(
        visit_plan({r.area_name: r.species for r in areas}),
        "step int, area_name string, new_species bigint, new_pokemon_ids array<int>, met_species bigint")
