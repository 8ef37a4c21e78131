"""Headed UTF-8 CSV readers and the summary writer.

Three readers serve three purposes:

* ``scan_csv_strings`` - every column as text; only an unquoted empty field is
  null, so tokens such as ``NA``, leading zeros and edge spaces survive.
* ``scan_csv_inferred`` - the workbook staging reader: common null tokens
  become null, then each column takes the narrowest type all its values fit.
* ``scan_csv_typed`` - reloads a warehouse table with its declared schema.

``sink_csv`` writes the counterpart: a header, nulls as empty fields, the
empty string as a quoted empty field, values untrimmed.

Multi-line quoted fields make a file unsplittable; ``multi_line=False`` keeps
large single-line files splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field values read as null by the staging reader, in addition to empty.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Rows per written file: a reader takes each file whole, as fields may hold line breaks.
ROWS_PER_FILE = 250_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The CSV parser reports an unquoted empty field as this marker, which then
# reads as null, while a quoted empty field stays ''.
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV with every column as a string; only empty fields are null."""
    return (
        _reader(spark, multi_line)
        .option("inferSchema", "false")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Reload a CSV written by ``sink_csv`` with its declared schema.

    Date-times are read without a pattern: Spark's parser of standard date-times
    takes the written form too and is much faster than one made from a pattern.
    """
    return (
        _reader(spark, multi_line)
        .schema(schema)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def null_tokens_to_null(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Replace every field that equals one of ``tokens`` exactly with null."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return df.select(*[
        F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type per text column, from one aggregate pass.

    A column whose non-null values are all integers is ``bigint``; all decimal
    numbers, ``double``; otherwise ``string``. An all-null column stays ``string``.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        is_int = col.rlike(INTEGER_TEXT) & col.try_cast("long").isNotNull()
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(is_int).alias(f"i{i}"),
            F.count_if(col.rlike(DECIMAL_TEXT) & col.try_cast("double").isNotNull()).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        present, ints, decimals = stats[f"n{i}"], stats[f"i{i}"], stats[f"d{i}"]
        if present and ints == present:
            types[c] = "bigint"
        elif present and decimals == present:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV, null tokens as null, each column in its inferred type."""
    text = null_tokens_to_null(scan_csv_strings(spark, path, multi_line))
    types = infer_column_types(text)
    return text.select(*[
        (F.col(f"`{c}`") if t == "string" else F.col(f"`{c}`").try_cast(t)).alias(c) for c, t in types.items()
    ])


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV folder that reads back unchanged.

    Null is an empty field and '' a quoted empty field; values are written
    untrimmed and quoted where a comma, quote, line break or edge space needs it.
    A file holds at most ``ROWS_PER_FILE`` rows, unless ``single_file`` asks for one
    file, which is for small summaries meant to be opened by hand.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
