"""Conform each source to the shared entity shapes and stack the sources.

Database tables arrive typed; workbook sheets arrive as text with their own
headers. Each conform step renames, keeps values unchanged and adds the match
key the warehouse joins on. ``load_seq`` is carried along as the input order
that settles ties later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import clean_amount, parse_amount_text, parse_workbook_datetime
from ordermart.functions.text import concat_filled, match_key
from ordermart.operators.columns import tag_source

SOURCE_SQL = "sql"
SOURCE_EXCEL = "excel"
# Source priority: database rows win over workbook rows.
SOURCE_RANK = {SOURCE_SQL: 0, SOURCE_EXCEL: 1}

CUSTOMER_COLUMNS = ["customerid", "companyname", "region", "city", "country", "phone", "fax"]
EMPLOYEE_COLUMNS = ["employeeid", "firstname", "lastname", "title"]


def conform_customers_sql(db_customers: DataFrame) -> DataFrame:
    """Database customers in the shared shape, with the company match key."""
    return db_customers.select(
        *CUSTOMER_COLUMNS,
        match_key("companyname").alias("company_norm"),
        F.col("load_seq").cast("long"),
    )


def conform_customers_excel(wb_customers: DataFrame) -> DataFrame:
    """Workbook customers in the shared shape; the id stays text as written."""
    return wb_customers.select(
        F.col("id").alias("customerid"),
        F.col("company").alias("companyname"),
        F.col("state_province").alias("region"),
        F.col("city"),
        F.col("country_region").alias("country"),
        F.col("business_phone").alias("phone"),
        F.col("fax_number").alias("fax"),
        match_key("company").alias("company_norm"),
        F.col("load_seq").cast("long"),
    )


def conform_employees_sql(db_employees: DataFrame) -> DataFrame:
    """Database employees with a match key of the full name (null parts read as '')."""
    return db_employees.select(
        F.col("employeeid").cast("string").alias("employeeid"),
        "firstname",
        "lastname",
        "title",
        match_key(concat_filled("firstname", "lastname")).alias("emp_norm"),
        F.col("load_seq").cast("long"),
    )


def conform_employees_excel(wb_employees: DataFrame) -> DataFrame:
    """Workbook employees in the shared employee shape."""
    return wb_employees.select(
        F.col("id").alias("employeeid"),
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        F.col("job_title").alias("title"),
        match_key(concat_filled("first_name", "last_name")).alias("emp_norm"),
        F.col("load_seq").cast("long"),
    )


def conform_orders_sql(db_orders: DataFrame) -> DataFrame:
    """Database orders: text IDs, dates as given, freight 0 when null or NaN."""
    return db_orders.select(
        F.col("orderid").cast("string").alias("orderid"),
        F.col("customerid"),
        F.col("employeeid").cast("string").alias("employeeid"),
        F.col("orderdate").cast("timestamp_ntz").alias("orderdate"),
        F.col("shippeddate").cast("timestamp_ntz").alias("shippeddate"),
        clean_amount("freight").alias("freight"),
        F.col("load_seq").cast("long"),
    )


def conform_orders_excel(wb_orders: DataFrame) -> DataFrame:
    """Workbook orders: party names with match keys, parsed dates and freight."""
    return wb_orders.select(
        F.col("order_id").alias("orderid"),
        F.col("customer").alias("customer_source"),
        F.col("employee").alias("employee_source"),
        match_key("customer").alias("customer_norm"),
        match_key("employee").alias("employee_norm"),
        parse_workbook_datetime("order_date").alias("orderdate"),
        parse_workbook_datetime("shipped_date").alias("shippeddate"),
        parse_amount_text("shipping_fee").alias("freight"),
        F.col("load_seq").cast("long"),
    )


def union_customer_sources(db_customers: DataFrame, wb_customers: DataFrame) -> DataFrame:
    """Conformed customers of both sources with lineage and priority."""
    cols = ["customerid", "companyname", "company_norm", "region", "city", "country", "phone", "fax",
            "source", "source_rank", "load_seq"]
    sql = tag_source(conform_customers_sql(db_customers), SOURCE_SQL, SOURCE_RANK[SOURCE_SQL])
    excel = tag_source(conform_customers_excel(wb_customers), SOURCE_EXCEL, SOURCE_RANK[SOURCE_EXCEL])
    return sql.select(*cols).unionByName(excel.select(*cols))


def union_employee_sources(db_employees: DataFrame, wb_employees: DataFrame) -> DataFrame:
    """Conformed employees of both sources with lineage and priority."""
    cols = ["employeeid", "firstname", "lastname", "title", "emp_norm", "source", "source_rank", "load_seq"]
    sql = tag_source(conform_employees_sql(db_employees), SOURCE_SQL, SOURCE_RANK[SOURCE_SQL])
    excel = tag_source(conform_employees_excel(wb_employees), SOURCE_EXCEL, SOURCE_RANK[SOURCE_EXCEL])
    return sql.select(*cols).unionByName(excel.select(*cols))
