"""Column-level operators: header cleaning, alias resolution and lineage tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stripped_name(name: str) -> str:
    return name.strip()


def snake_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def clean_headers(df: DataFrame, snake: bool = False) -> DataFrame:
    """Rename columns: edge spaces stripped, and in snake form lower case with '_' for spaces."""
    rename = snake_name if snake else stripped_name
    return df.toDF(*[rename(c) for c in df.columns])


def resolve_columns(df: DataFrame, spec: Mapping[str, tuple[Sequence[str], object]]) -> DataFrame:
    """Build each output from the first alias that exists as a column, else a constant.

    The choice is made once per table from its column names (matching case),
    never row by row, so a null in the chosen column stays null.
    """
    present = set(df.columns)
    out = []
    for name, (aliases, default) in spec.items():
        source = next((a for a in aliases if a in present), None)
        if source is not None:
            out.append(F.col(f"`{source}`").cast("string").alias(name))
        else:
            out.append(F.lit(default).cast("string").alias(name))
    return df.select(*out)


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def tag_source(df: DataFrame, source: str, rank: int) -> DataFrame:
    """Add lineage: the source name and its priority (lower wins)."""
    return df.withColumns({"source": F.lit(source), "source_rank": F.lit(rank).cast("int")})


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; a column missing on one side is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def header_report(df: DataFrame) -> DataFrame:
    """One row per column: position, name as given, stripped name and snake name."""
    rows = [(i + 1, c, stripped_name(c), snake_name(c)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "position int, original string, stripped string, snake string")
