"""Many-to-one lookups that never multiply the probing rows.

A lookup is a plain join with a table reduced to one row per key. Spark
broadcasts that table when its measured size allows, and otherwise splits the
partitions of keys that hold a large share of the rows, null keys included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduce_to_last(df: DataFrame, key: str, order_col: str, values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the values of the row with the largest ``order_col``.

    ``max_by`` is a partial aggregate, so a key repeated many times is
    reduced on the map side before any shuffle.
    """
    aggs = [F.max_by(F.col(v), F.col(order_col)).alias(v) for v in values]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def lookup(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``right``, which has at most one row per key, onto ``left``."""
    return left.join(right, list(on), how)
