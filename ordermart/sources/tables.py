"""The six raw landing tables and how to read them.

Each table is one Parquet folder ``<root>/<name>.parquet``, or a folder as the
landing jobs write it, whose columns still have the names of the database or the
sheets. A source that is missing becomes an empty table of its declared shape,
so a warehouse build over a partial landing still runs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.numbering import number_rows
from ordermart.sources.files import path_exists

DB_CUSTOMERS = (
    "customerid string, companyname string, contactname string, contacttitle string, "
    "address string, city string, region string, postalcode string, country string, "
    "phone string, fax string, load_seq long"
)
DB_EMPLOYEES = (
    "employeeid long, lastname string, firstname string, title string, hiredate timestamp_ntz, "
    "city string, region string, country string, homephone string, notes string, "
    "reportsto long, load_seq long"
)
DB_ORDERS = (
    "orderid long, customerid string, employeeid long, orderdate timestamp_ntz, "
    "requireddate timestamp_ntz, shippeddate timestamp_ntz, shipvia int, freight double, "
    "shipname string, shipcity string, shipcountry string, loaded_at timestamp_ntz, load_seq long"
)
_WB_PARTY = (
    "id string, company string, last_name string, first_name string, email_address string, "
    "job_title string, business_phone string, home_phone string, mobile_phone string, "
    "fax_number string, address string, city string, state_province string, "
    "zip_postal_code string, country_region string, web_page string, notes string, "
    "attachments string, workbook string, load_seq long"
)
WB_CUSTOMERS = _WB_PARTY
WB_EMPLOYEES = _WB_PARTY
WB_ORDERS = (
    "order_id string, employee string, customer string, order_date string, "
    "shipped_date string, ship_via string, ship_name string, ship_address string, "
    "ship_city string, ship_state_province string, ship_zip_postal_code string, "
    "ship_country_region string, shipping_fee string, taxes string, payment_type string, "
    "paid_date string, notes string, tax_rate string, tax_status string, status_id string, "
    "workbook string, load_seq long"
)

# DDL of each raw table, in column order.
RAW_SCHEMAS: dict[str, str] = {
    "db_customers": DB_CUSTOMERS,
    "db_employees": DB_EMPLOYEES,
    "db_orders": DB_ORDERS,
    "wb_customers": WB_CUSTOMERS,
    "wb_employees": WB_EMPLOYEES,
    "wb_orders": WB_ORDERS,
}


# Folder in which the landing jobs leave each raw table.
LANDED = {
    "db_customers": "db_customers", "db_employees": "db_employees", "db_orders": "db_orders",
    "wb_customers": "customers", "wb_employees": "employees", "wb_orders": "orders",
}
# Further names of a column, by preference, tried after its own. Case, spaces and signs do not count.
ALIASES = {
    "companyname": ["Company"],
    "company": ["Company Name"],
    "state_province": ["State", "Region"],
    "country_region": ["Country"],
    "job_title": ["Title"],
    "customer": ["Company"],
    "employee": ["Employee Name"],
    "shipping_fee": ["Freight"],
}


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where raw table ``name`` lies under ``root``; None when it is missing."""
    base = root.rstrip("/")
    return next((p for p in (f"{base}/{name}.parquet", f"{base}/{LANDED[name]}") if path_exists(spark, p)), None)


def _plain(column: str) -> str:
    return re.sub(r"[\W_]+", "", column).lower()


def _landed_value(landed: DataFrame, aliases: list[str]) -> Column:
    """The first column among ``aliases`` that exists; for sheet rows, that their own sheet has.

    A sheet's choice is the same for all its rows, so a blank cell stays null
    also where another column could fill it.
    """
    names = [c for a in aliases for c in landed.columns if _plain(c) == _plain(a)]
    if names and "sheet_header" not in landed.columns:
        return F.col(f"`{names[0]}`")
    value = F.lit(None)
    for name in reversed(names):
        # The file's path is no cell of the sheet.
        there = F.lit(True) if name == "workbook" else F.array_contains("sheet_header", name.lower())
        value = F.when(there, F.col(f"`{name}`")).otherwise(value)
    return value


def conform_landed(landed: DataFrame, name: str) -> DataFrame:
    """A landed table with the columns and types of raw table ``name``.

    Columns that were not landed are null, as are values that do not fit their
    type. Workbooks may name a column differently from each other, so the
    names are chosen by each sheet's own header. Rows without ``load_seq`` are
    numbered: sheet rows by workbook and row, database rows by their first column.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[name])
    columns = [_landed_value(landed, [f.name, *ALIASES.get(f.name, [])]).try_cast(f.dataType).alias(f.name) for f in schema]
    if "load_seq" in {c.lower() for c in landed.columns}:
        return landed.select(*columns)
    if "sheet_row" in landed.columns:
        order = ["workbook", "_sheet_row"]
        columns.append(F.col("sheet_row").alias("_sheet_row"))
    else:
        order = [schema[0].name]
    return number_rows(landed.select(*columns).drop("load_seq"), order, "load_seq").select(*schema.names)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table in its declared landing schema, or an empty table of that shape.

    Reading with the declared schema needs no schema-inference pass over the
    files, and every later step sees the same column order and types.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[name])
    path = table_path(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return conform_landed(spark.read.parquet(path), name)


class RawTables:
    """Lazy access to the six raw tables under one root, each read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.root, name)
        return self._frames[name]
