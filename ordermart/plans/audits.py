"""Data-quality views over the warehouse build: what deduplication merged,
which orders stayed unresolved, where the source-ID fallback matched, which
shipments fall outside the calendar and how many raw values failed to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import is_number_text, workbook_date_fails
from ordermart.functions.text import concat_filled
from ordermart.operators.lookup import lookup
from ordermart.plans.conform import SOURCE_EXCEL, SOURCE_SQL



def _distinct_with_null(c: str):
    """Distinct values of ``c`` with null counted as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def customer_duplicate_groups(candidates: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each company match key held by two or more raw rows, and the row that won."""
    groups = (
        candidates.groupBy("company_norm")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("source") == SOURCE_SQL).alias("sql_rows"),
            F.count_if(F.col("source") == SOURCE_EXCEL).alias("excel_rows"),
            _distinct_with_null("companyname").alias("distinct_names"),
        )
        .where(F.col("_rows") >= 2)
    )
    winners = dim_customers.select(
        "company_norm", "customer_key",
        F.col("source").alias("winner_source"), F.col("customerid").alias("winner_customerid"),
    )
    return lookup(groups, winners, ["company_norm"]).select(
        "company_norm", "customer_key",
        F.col("sql_rows").cast("long"), F.col("excel_rows").cast("long"),
        F.col("distinct_names").cast("long"), "winner_source", "winner_customerid",
    )


def employee_duplicate_groups(candidates: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Each employee name key held by two or more raw rows, and the row that won."""
    groups = (
        candidates.groupBy("emp_norm")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("source") == SOURCE_SQL).alias("sql_rows"),
            F.count_if(F.col("source") == SOURCE_EXCEL).alias("excel_rows"),
            _distinct_with_null("employeeid").alias("distinct_ids"),
        )
        .where(F.col("_rows") >= 2)
    )
    winners = dim_employees.select(
        "emp_norm", "employee_key",
        F.col("source").alias("winner_source"), F.col("employeeid").alias("winner_employeeid"),
    )
    return lookup(groups, winners, ["emp_norm"]).select(
        "emp_norm", "employee_key",
        F.col("sql_rows").cast("long"), F.col("excel_rows").cast("long"),
        F.col("distinct_ids").cast("long"), "winner_source", "winner_employeeid",
    )


def orders_missing_keys(fact: DataFrame) -> DataFrame:
    """Fact orders whose customer or employee key stayed unresolved."""
    no_c = F.col("customer_key").isNull()
    no_e = F.col("employee_key").isNull()
    missing = F.when(no_c & no_e, "both").when(no_c, "customer").otherwise("employee")
    return fact.where(no_c | no_e).select(
        "fact_key", "source", "orderid", "company_norm", "employee_norm", missing.alias("missing")
    )


def id_fallback_audit(resolution: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Orders whose customer or employee key came from the source-ID fallback.

    The fallback matches the order's ID exactly against the dimension's ID,
    so the ID shown is that of the matched dimension row.
    """
    customers = resolution.where(F.col("customer_via") == "id").select(
        "fact_key", F.lit("customer").alias("party"), F.col("customer_key").alias("resolved_key"))
    customers = lookup(customers, dim_customers.select(
        F.col("customer_key").alias("resolved_key"), F.col("customerid").alias("id_value"),
        F.col("source").alias("matched_source"), F.col("companyname").alias("matched_name")), ["resolved_key"])
    employees = resolution.where(F.col("employee_via") == "id").select(
        "fact_key", F.lit("employee").alias("party"), F.col("employee_key").alias("resolved_key"))
    employees = lookup(employees, dim_employees.select(
        F.col("employee_key").alias("resolved_key"), F.col("employeeid").alias("id_value"),
        F.col("source").alias("matched_source"),
        concat_filled("firstname", "lastname").alias("matched_name")), ["resolved_key"])
    cols = ["fact_key", "party", "id_value", "resolved_key", "matched_source", "matched_name"]
    return customers.select(*cols).unionByName(employees.select(*cols))


def shipments_outside_calendar(fact: DataFrame, last_day) -> DataFrame:
    """Delivered orders whose ship day has no calendar row; side tells which end."""
    side = F.when(F.to_date("shippeddate") > F.lit(last_day), "after").otherwise("before")
    return fact.where(F.col("shippeddate").isNotNull() & F.col("shippeddate_key").isNull()).select(
        "fact_key", "source", "orderid", "orderdate", "shippeddate", side.alias("side")
    )


def parse_failures_by_source(db_orders: DataFrame, wb_orders: DataFrame) -> DataFrame:
    """Per source and field: values present, values the parse rule rejects, and nulls."""
    def counts(c: str, fails):
        return [
            F.count(F.col(c)).alias(f"{c}__present"),
            F.count_if(fails).alias(f"{c}__failed"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
        ]

    db = db_orders.agg(
        *counts("orderdate", F.lit(False)),
        *counts("shippeddate", F.lit(False)),
        *counts("freight", F.isnan(F.col("freight"))),
    )
    wb = wb_orders.agg(
        *counts("order_date", workbook_date_fails("order_date")),
        *counts("shipped_date", workbook_date_fails("shipped_date")),
        *counts("shipping_fee", F.col("shipping_fee").isNotNull() & ~is_number_text("shipping_fee")),
    )

    def unpivot(df: DataFrame, source: str, fields: list[str]) -> DataFrame:
        rows = F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}__present").cast("long").alias("present"),
                     F.col(f"{f}__failed").cast("long").alias("failed"),
                     F.col(f"{f}__missing").cast("long").alias("missing"))
            for f in fields
        ])
        return df.select(F.lit(source).alias("source"), F.inline(rows))

    return unpivot(db, SOURCE_SQL, ["orderdate", "shippeddate", "freight"]).unionByName(
        unpivot(wb, SOURCE_EXCEL, ["order_date", "shipped_date", "shipping_fee"])
    )


# Days after the order date beyond which a landed database row counts as late.
LATE_AFTER_DAYS = 30


def late_arrivals_by_month(db_orders: DataFrame) -> DataFrame:
    """Per order month: database rows landed, and those landed more than 30 days after the order.

    Late extracts change figures already published for past months; this view
    shows how much each month moved after the fact.
    """
    days_late = F.datediff(F.to_date("loaded_at"), F.to_date("orderdate"))
    return (
        db_orders.where(F.col("orderdate").isNotNull())
        .groupBy(F.date_format("orderdate", "yyyy-MM").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("rows_landed"),
            F.count_if(days_late > LATE_AFTER_DAYS).alias("late_rows"),
            F.max(days_late).cast("long").alias("max_days_late"),
        )
    )
