"""Delivery KPIs over the order fact.

Every summary first reduces the fact to one row per dimension key with a
partial aggregate - so one customer holding a large share of all orders is
combined on the map side - and only then attaches dimension attributes and
regroups by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import month_bucket, parse_workbook_datetime, percent_rate
from ordermart.functions.text import concat_filled
from ordermart.operators.lookup import lookup

MEASURES = ["total_orders", "delivered", "not_delivered"]
TOP_K = 20


def _partial_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("_n"), F.sum("delivered").alias("_d")]


def _measures() -> list[Column]:
    total = F.coalesce(F.sum("_n"), F.lit(0)).cast("long")
    delivered = F.coalesce(F.sum("_d"), F.lit(0)).cast("long")
    return [total.alias("total_orders"), delivered.alias("delivered"), (total - delivered).alias("not_delivered")]


def kpi_global(fact: DataFrame) -> DataFrame:
    """Orders, delivered, not delivered and delivered rate (percent, two places)."""
    totals = fact.agg(*_partial_counts()).agg(*_measures())
    return totals.select(*MEASURES, percent_rate(F.col("delivered"), F.col("total_orders")).alias("delivered_rate"))


def kpi_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivery measures per customer country (from the dimension, not the ship country)."""
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(*_partial_counts())
    countries = dim_customers.select("customer_key", "country")
    joined = lookup(per_key, countries, ["customer_key"], how="inner")
    return joined.where(F.col("country").isNotNull()).groupBy("country").agg(*_measures())


def kpi_by_employee(fact: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Delivery measures per employee full name; unmatched orders fall in ' '."""
    per_key = fact.groupBy("employee_key").agg(*_partial_counts())
    names = dim_employees.select("employee_key", "firstname", "lastname")
    joined = lookup(per_key, names, ["employee_key"])
    return joined.groupBy(concat_filled("firstname", "lastname").alias("employee_name")).agg(*_measures())


def kpi_by_month(fact: DataFrame) -> DataFrame:
    """Delivery measures per 'yyyy-MM' of the order date; undated orders left out."""
    return (
        fact.where(F.col("orderdate").isNotNull())
        .groupBy(month_bucket("orderdate").alias("period"))
        .agg(*_partial_counts())
        .select("period", *_measures_from_partials())
    )


def _measures_from_partials() -> list[Column]:
    total = F.col("_n").cast("long")
    delivered = F.coalesce(F.col("_d"), F.lit(0)).cast("long")
    return [total.alias("total_orders"), delivered.alias("delivered"), (total - delivered).alias("not_delivered")]


def kpi_by_country_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivery measures per customer country and order month."""
    per_key = (
        fact.where(F.col("customer_key").isNotNull() & F.col("orderdate").isNotNull())
        .groupBy("customer_key", month_bucket("orderdate").alias("period"))
        .agg(*_partial_counts())
    )
    countries = dim_customers.select("customer_key", "country")
    joined = lookup(per_key, countries, ["customer_key"], how="inner")
    return joined.where(F.col("country").isNotNull()).groupBy("country", "period").agg(*_measures())


def top_by_orders(summary: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` groups with the most orders, ties by ascending key, ranked 1..k."""
    order = [F.desc("total_orders"), F.asc(key)]
    top = summary.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, *MEASURES)


def sort_summary(summary: DataFrame, key: str) -> DataFrame:
    """A summary in ascending order of its group key."""
    return summary.orderBy(key)


def freight_by_country_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Total and average freight per customer country and order month.

    Freight is stored on every fact row but no delivery summary uses it; this
    view shows what shipping costs per market and month.
    """
    per_key = (
        fact.where(F.col("customer_key").isNotNull() & F.col("orderdate").isNotNull())
        .groupBy("customer_key", month_bucket("orderdate").alias("period"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("freight").alias("_f"))
    )
    countries = dim_customers.select("customer_key", "country")
    joined = lookup(per_key, countries, ["customer_key"], how="inner").where(F.col("country").isNotNull())
    orders = F.sum("_n").cast("long")
    freight = F.sum("_f")
    return joined.groupBy("country", "period").agg(
        orders.alias("orders"),
        freight.alias("total_freight"),
        (freight / orders).alias("avg_freight"),
    )


def kpi_by_ship_country(db_orders: DataFrame, wb_orders: DataFrame) -> DataFrame:
    """Delivery measures per country an order ships to, over every landed row of both sources."""
    orders = db_orders.select(F.col("shipcountry").alias("ship_country"), F.col("shippeddate").isNotNull().alias("shipped")).unionByName(
        wb_orders.select(F.col("ship_country_region").alias("ship_country"), parse_workbook_datetime("shipped_date").isNotNull().alias("shipped")))
    return orders.where(F.col("ship_country").isNotNull()).groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("shipped").alias("delivered"), F.count_if(~F.col("shipped")).alias("not_delivered"))


def on_time_by_shipper(db_orders: DataFrame) -> DataFrame:
    """Orders per shipper and month due: shipped by the required day, after it, or not at all."""
    due, shipped = F.to_date("requireddate"), F.to_date("shippeddate")
    return db_orders.where(F.col("requireddate").isNotNull()).groupBy("shipvia", month_bucket("requireddate").alias("due_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(shipped <= due).alias("on_time"),
        F.count_if(shipped > due).alias("late"), F.count_if(shipped.isNull()).alias("not_shipped"))
