"""Small statistics expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wilson_bounds(successes: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper bound of the Wilson score interval for ``successes / n``."""
    p = successes.cast("double") / n
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + F.lit(z2) / n
    return (centre - half) / denom, (centre + half) / denom
