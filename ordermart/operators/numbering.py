"""Gapless, ordered surrogate keys without a single-partition sort.

A global ``row_number()`` funnels every row through one task. Instead the
rows are range-partitioned on the ordering columns and sorted inside each
partition; each row records its partition and its position there. That
layout is frozen by writing it to the shared checkpoint folder (range bounds
come from sampling, so a recomputation could draw different ones). Counting rows per partition
gives one small row per partition; a running sum over those few rows is the
offset each partition adds to its local positions.

``number_by_position`` serves the common case of a numeric landing position
as the order, with no materialisation at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import materialize, shuffle_partitions

# monotonically_increasing_id puts the partition index above bit 33 and the
# row position inside the partition below it.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = 1..N following ``order_by``; ties are numbered in any order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    positioned = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    positioned = materialize(positioned, "numbering").withColumn(
        "_part", F.shiftright(F.col("_row_id"), _POSITION_BITS)
    )
    # One row per partition: a proven bound, so a global window and a
    # broadcast are both safe here.
    offsets = (
        positioned.groupBy("_part")
        .count()
        .select(
            "_part",
            (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset"),
        )
    )
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_row_id", "_part", "_offset")
    )


def even_cuts(df: DataFrame, column: str, count: int) -> list[float]:
    """Values that cut ``column`` into ``count`` ranges of about equally many rows of ``df``.

    A value held by more rows than a few such ranges is listed repeatedly.
    """
    return df.approxQuantile(column, [i / count for i in range(1, count)], 1 / (2 * count))


def _slices(cuts: Sequence[float], column: str, out: str) -> Bucketizer:
    return Bucketizer(splits=[-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf], inputCol=column, outputCol=out)


def even_slices(df: DataFrame, column: str, count: int, out: str) -> Bucketizer:
    """Cuts the values of ``column`` into at most ``count`` ranges that hold about equally many rows of ``df``."""
    return _slices(even_cuts(df, column, count), column, out)


def slice_count(spark: SparkSession) -> int:
    """Slices of landing positions that are numbered side by side."""
    return 4 * shuffle_partitions(spark)


def number_by_position(
    df: DataFrame,
    rank_col: str,
    seq_col: str,
    weight_col: str,
    key: str,
    buckets: int | None = None,
    positions: DataFrame | None = None,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Number rows ordered by (``rank_col``, ``seq_col``), each row taking ``weight_col`` keys.

    ``seq_col`` is a landing position. Its range is cut at quantiles, so that
    slices hold similar numbers of rows however the positions are spread. Each slice is a
    window partition: a running sum of weights inside it plus the slice's
    offset - the weights of all earlier slices, from a small aggregate - gives
    the first key of every row. Everything is a function of the row values,
    so recomputing any task yields the same keys; no checkpoint is needed.
    Rows with equal (rank, seq) must be identical; their order is free.

    ``positions``, when given, holds (rank, seq) once per unit of weight - for
    example the landing positions of the raw rows - so slice bounds and
    offsets come from a narrow scan instead of recomputing ``df``. ``cuts``, when
    given, are the ``even_cuts`` of these positions.
    """
    if positions is None:
        positions = df.select(rank_col, seq_col, weight_col)
    else:
        positions = positions.select(rank_col, seq_col, F.lit(1).cast("long").alias(weight_col))
    if cuts is None:
        cuts = even_cuts(positions, seq_col, buckets or slice_count(df.sparkSession))
    slices = _slices(cuts, seq_col, "_slot")
    slotted, slotted_positions = slices.transform(df), slices.transform(positions)
    # Weight per (rank, slot): at most ranks * n rows; a global running sum over them is safe.
    offsets = (
        slotted_positions.groupBy(rank_col, "_slot")
        .agg(F.sum(weight_col).alias("_w"))
        .select(
            rank_col, "_slot",
            (F.sum("_w").over(Window.orderBy(rank_col, "_slot")) - F.col("_w")).alias("_offset"),
        )
    )
    within = Window.partitionBy(rank_col, "_slot").orderBy(seq_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        slotted.join(F.broadcast(offsets), [rank_col, "_slot"])
        .withColumn(key, (F.col("_offset") + F.sum(weight_col).over(within) - F.col(weight_col) + F.lit(1))
                    .cast("long"))
        .drop("_slot", "_offset")
    )
