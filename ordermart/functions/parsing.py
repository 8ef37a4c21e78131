"""Parsers for text cells of the office workbooks, as native column expressions.

Workbook cells are free text. A value is accepted only when it has one of
the documented shapes; anything else becomes null (dates) or 0 (amounts), so a
bad cell never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import trim_whitespace

# Accepted workbook date shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:[0-5]\d)?\z"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"

# A plain decimal number: optional sign, digits with at most one point, and
# an optional exponent.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_workbook_datetime(c: Column | str) -> Column:
    """Parse a workbook date cell to timestamp_ntz; other text gives null.

    Impossible calendar values such as 2006-02-30 or 25:00:00 give null too.
    """
    c = F.col(c) if isinstance(c, str) else c
    iso = F.when(c.rlike(ISO_DATETIME), c).when(c.rlike(US_DATE), F.regexp_replace(c, US_DATE, "$3-$1-$2"))
    return iso.try_cast("timestamp_ntz")


def workbook_date_fails(c: Column | str) -> Column:
    """True for a non-null cell the workbook date rule rejects."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_workbook_datetime(c).isNull()


def is_number_text(c: Column | str) -> Column:
    """True when the cell, edge whitespace trimmed, is a plain decimal number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(trim_whitespace(c).rlike(NUMBER_TEXT), F.lit(False))


def parse_amount_text(c: Column | str) -> Column:
    """Amount from a text cell; junk such as NaN, 1,5, 5d or $20, or null, gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    value = F.when(is_number_text(c), trim_whitespace(c).try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def clean_amount(c: Column | str) -> Column:
    """A typed amount with null or NaN read as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def percent_rate(part: Column, total: Column) -> Column:
    """``part / total * 100`` to two places, halves to even; 0 when total is 0.

    ``rint`` rounds half to even on the scaled ratio, the way NumPy formats
    rates, so 1 of 32 gives 3.12.
    """
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return F.coalesce(F.rint(ratio * F.lit(10000.0)) / F.lit(100.0), F.lit(0.0))


def month_bucket(ts: Column | str) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def date_key(d: Column | str) -> Column:
    """Integer key yyyyMMdd of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "EEEE")
