"""Staged workbook tables and the consolidated two-source stacks.

Staging renames workbook columns and adds a staging name key; consolidation
stacks raw database rows (with a light name key) on the staged workbook rows
without deduplication. Columns are matched by exact name, so a name present
on one side only is null on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_workbook_datetime
from ordermart.functions.text import concat_strict, light_key, staging_key
from ordermart.operators.columns import union_sources
from ordermart.plans.conform import SOURCE_EXCEL, SOURCE_SQL


def stage_customers(wb_customers: DataFrame) -> DataFrame:
    """Workbook customers in eleven staged columns with a contact name and staging key."""
    return wb_customers.select(
        F.col("id").alias("customer_source_id"),
        F.col("company").alias("companyname"),
        concat_strict("first_name", " ", "last_name").alias("contactname"),
        "address",
        "city",
        F.col("state_province").alias("region"),
        F.col("zip_postal_code").alias("postalcode"),
        F.col("country_region").alias("country"),
        F.col("business_phone").alias("phone"),
        F.col("fax_number").alias("fax"),
        staging_key("company").alias("company_norm"),
    )


def stage_employees(wb_employees: DataFrame) -> DataFrame:
    """Workbook employees in eleven staged columns with a staging key of the full name."""
    return wb_employees.select(
        F.col("id").alias("employee_source_id"),
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        F.col("job_title").alias("title"),
        "address",
        "city",
        F.col("state_province").alias("region"),
        F.col("zip_postal_code").alias("postalcode"),
        F.col("country_region").alias("country"),
        "notes",
        staging_key(concat_strict("first_name", " ", "last_name")).alias("emp_norm"),
    )


def stage_orders(wb_orders: DataFrame) -> DataFrame:
    """Workbook orders: ID, staging keys of the parties, parsed dates, ship country, delivered."""
    shipped = parse_workbook_datetime("shipped_date")
    return wb_orders.select(
        F.col("order_id").alias("order_source_id"),
        staging_key("customer").alias("customer_norm"),
        staging_key("employee").alias("employee_norm"),
        parse_workbook_datetime("order_date").alias("orderdate"),
        shipped.alias("shippeddate"),
        F.col("ship_country_region").alias("shipcountry"),
        shipped.isNotNull().cast("int").alias("delivered"),
    )


def consolidate_customers(db_customers: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Raw database customers with a light name key, stacked on the staged workbook customers."""
    db = db_customers.withColumns({"company_norm": light_key("companyname"), "source": F.lit(SOURCE_SQL)})
    return union_sources(db, staged_customers.withColumn("source", F.lit(SOURCE_EXCEL)))


def consolidate_employees(db_employees: DataFrame, staged_employees: DataFrame) -> DataFrame:
    """Raw database employees with a light key of the full name, stacked on the staged ones."""
    db = db_employees.withColumns({
        "emp_norm": light_key(concat_strict("firstname", " ", "lastname")),
        "source": F.lit(SOURCE_SQL),
    })
    return union_sources(db, staged_employees.withColumn("source", F.lit(SOURCE_EXCEL)))


def consolidate_orders(db_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Raw database orders with delivered flag and light keys of the party IDs, stacked on staged orders.

    On database rows the two keys come from IDs, on workbook rows from names,
    so they are not comparable across sources.
    """
    db = db_orders.withColumns({
        "delivered": F.col("shippeddate").isNotNull().cast("int"),
        "source": F.lit(SOURCE_SQL),
        "customer_norm": light_key("customerid"),
        # A number's text is its own key.
        "employee_norm": F.coalesce(F.col("employeeid").cast("string"), F.lit("")),
    })
    return union_sources(db, staged_orders.withColumn("source", F.lit(SOURCE_EXCEL)))
