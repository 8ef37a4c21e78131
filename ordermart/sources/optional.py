"""Read a source from the first candidate file name present, ignoring case.

A landing folder may spell a file ``Customers.csv``, ``customers.csv`` or
``CUSTOMERS.csv``. The first candidate that matches a file's name without
regard to case wins. A missing folder, a missing file or a header-only file
gives an empty table of the caller's shape, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.sources.csv import scan_csv_strings
from ordermart.sources.files import list_names


def find_source(spark: SparkSession, folder: str, candidates: Sequence[str]) -> str | None:
    """The on-disk name of the first candidate present in ``folder``, or None."""
    names = list_names(spark, folder)
    if not names:
        return None
    by_lower: dict[str, str] = {}
    for name in sorted(names):
        by_lower.setdefault(name.lower(), name)
    for candidate in candidates:
        if candidate.lower() in by_lower:
            return by_lower[candidate.lower()]
    return None


def read_optional_csv(spark: SparkSession, folder: str, candidates: Sequence[str],
                      schema: StructType | str) -> tuple[str | None, DataFrame]:
    """(found name, rows as text in ``schema``'s columns); empty when not found."""
    shape = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = find_source(spark, folder, candidates)
    if found is None:
        return None, spark.createDataFrame([], shape)
    df = scan_csv_strings(spark, f"{folder.rstrip('/')}/{found}")
    present = set(df.columns)
    return found, df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in shape.fields
    ])
