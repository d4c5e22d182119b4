"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows whose ``key`` comes first in a fixed random order; texts are read for these only."""
    chosen = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key, F.lit("sample")), key).limit(most)
    return rows.join(F.broadcast(chosen), key, "left_semi")
