"""Disguise classifier: logistic regression on how far a sighting's size and power sit
from what is normal for the species it appears to be.

A disguised sighting shows another species but keeps its own weight, height
and combat power, so deviations from the shown species' typical values carry
the signal.  Typical values are per-species aggregates of the training rows
(one small table, bounded by the number of species); training uses Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVIATIONS = ("weight", "height", "cp_per_level")
# A species' spread counts as if this many more sightings had shown the usual relative spread of all species.
PRIOR_ROWS = 10


def _base(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shown", F.coalesce("display_pokemon_id", "pokemon_id")).withColumn(
        "cp_per_level", F.try_divide(F.col("cp").cast("double"), F.col("level"))
    )


def species_norms(train: DataFrame) -> DataFrame:
    """Mean and standard deviation of each deviation feature per shown species."""
    aggs = []
    for c in DEVIATIONS:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), F.var_pop(c).alias(f"{c}_var")]
    norms = _base(train).groupBy("shown").agg(*aggs)
    everything = Window.partitionBy()  # one row for each species

    def spread(c: str) -> F.Column:
        n, mean, var = (F.col(f"{c}_{part}") for part in ("n", "mean", "var"))
        usual = F.try_divide(F.sum(n * F.try_divide(var, mean * mean)).over(everything), F.sum(n).over(everything))
        return F.sqrt((n * var + PRIOR_ROWS * usual * mean * mean) / (n + PRIOR_ROWS))

    return norms.withColumns({f"{c}_sd": spread(c) for c in DEVIATIONS})


def features(rows: DataFrame, norms: DataFrame) -> DataFrame:
    """Z-scores against the shown species' norms (unknown or NULL become 0)."""
    df = _base(rows).join(norms, "shown", "left")
    cols = {}
    for c in DEVIATIONS:
        mean = F.col(f"{c}_mean")
        sd = F.greatest(F.coalesce(F.col(f"{c}_sd"), F.lit(0.0)), F.abs(mean) * F.lit(0.05), F.lit(1e-6))
        z = (F.col(c) - mean) / sd
        cols[f"z_{c}"] = F.coalesce(F.greatest(F.least(z, F.lit(20.0)), F.lit(-20.0)), F.lit(0.0))
    return df.withColumns(cols)


def feature_names() -> list[str]:
    """Signed deviations only: the raw attributes vary mostly with the species and,
    with few disguised examples, would let the model fit noise."""
    return [f"z_{c}" for c in DEVIATIONS]


def train_and_score(train: DataFrame, score: DataFrame, label: str = "is_ditto") -> DataFrame:
    """Fit on ``train`` (label 0/1) and return (id, p_ditto) for every row of ``score``."""
    norms = species_norms(train).checkpoint()
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(
        features(train, norms).withColumn("label", F.col(label).cast("double"))
    )
    scored = fitted.transform(features(score, norms))
    return scored.select("id", vector_to_array("probability")[1].alias("p_ditto"))
