"""Keep one whole row per key, by priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first under ``order_by``, taken whole.

    The winner's values are never filled from losing rows. ``row_number() = 1``
    plans as a window group limit that also runs before the shuffle, so a key
    held by many rows sends at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
