"""Chart-ready tables over the denormalised order view.

``star_view`` carries one row per fact order with customer, employee and day
attributes. The chart tables count orders by those attributes; each first
reduces the fact to one row per dimension key, then labels the few reduced
rows, which gives the same counts as grouping the full view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import percent_rate
from ordermart.functions.text import concat_strict
from ordermart.operators.lookup import lookup
from ordermart.session import materialize

DELIVERED = "Livré"
NOT_DELIVERED = "Non livré"
# Point colours of the three-dimensional view.
COLOUR_DELIVERED = "green"
COLOUR_NOT_DELIVERED = "red"
# Hover label parts of the three-dimensional view.
LABEL_EMPLOYEE = "Employé : "
LABEL_CUSTOMER = "<br>Client : "
LABEL_DATE = "<br>Date : "
LABEL_STATUS = "<br>Statut : "


def status_label(delivered) -> F.Column:
    return F.when(F.col(delivered) == 1, F.lit(DELIVERED)).otherwise(F.lit(NOT_DELIVERED))


def _customer_attrs(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.select(
        "customer_key",
        concat_strict("customerid", " - ", "companyname").alias("customer_and_company"),
        "region",
        "customerid",
    )


def _employee_attrs(dim_employees: DataFrame) -> DataFrame:
    return dim_employees.select("employee_key", concat_strict("firstname", " ", "lastname").alias("employee_name"))


def _day_attrs(dim_temps: DataFrame) -> DataFrame:
    return dim_temps.select(F.col("date_key").alias("orderdate_key"), "date", "day", "month", "year")


def star_view(fact: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """The fact with customer label, region and ID, employee name, day parts and status."""
    view = lookup(fact, _customer_attrs(dim_customers), ["customer_key"])
    view = lookup(view, _employee_attrs(dim_employees), ["employee_key"])
    view = lookup(view, _day_attrs(dim_temps), ["orderdate_key"])
    return view.select(
        *fact.columns,
        "customer_and_company", "region", "customerid", "employee_name",
        "date", "day", "month", "year",
        status_label("delivered").alias("status"),
    )


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def orders_per_day(fact: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """Order count per calendar day of the order date."""
    per = _per_key(fact.where(F.col("orderdate_key").isNotNull()), "orderdate_key")
    days = dim_temps.select(F.col("date_key").alias("orderdate_key"), "date")
    return lookup(per, days, ["orderdate_key"], how="inner").groupBy("date").agg(F.sum("_n").cast("long").alias("orders"))


def orders_per_employee(fact: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Order count per employee display name; orders without a full name left out."""
    per = _per_key(fact.where(F.col("employee_key").isNotNull()), "employee_key")
    named = lookup(per, _employee_attrs(dim_employees), ["employee_key"], how="inner")
    return (
        named.where(F.col("employee_name").isNotNull())
        .groupBy("employee_name").agg(F.sum("_n").cast("long").alias("orders"))
    )


def orders_per_customer(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Order count per customer label '<customerid> - <companyname>'."""
    per = _per_key(fact.where(F.col("customer_key").isNotNull()), "customer_key")
    labelled = lookup(per, _customer_attrs(dim_customers), ["customer_key"], how="inner")
    return (
        labelled.where(F.col("customer_and_company").isNotNull())
        .groupBy("customer_and_company").agg(F.sum("_n").cast("long").alias("orders"))
    )


def status_counts(fact: DataFrame) -> DataFrame:
    """Order count per delivery status."""
    return fact.groupBy(status_label("delivered").alias("status")).agg(F.count(F.lit(1)).alias("orders"))


def _with_share(counts: DataFrame, total_orders: int) -> DataFrame:
    return counts.withColumn("percent", percent_rate(F.col("orders"), F.lit(total_orders)))


def status_share(fact: DataFrame) -> DataFrame:
    """Each status's percentage of all orders."""
    total = fact.count()
    return _with_share(status_counts(fact), total)


def region_share(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Order count and share per customer region, null region kept as a group."""
    total = fact.count()
    per = _per_key(fact, "customer_key")
    regions = dim_customers.select("customer_key", "region")
    counts = lookup(per, regions, ["customer_key"]).groupBy("region").agg(F.sum("_n").cast("long").alias("orders"))
    return _with_share(counts, total)


def region_employee_counts(fact: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Order count per (customer region, employee name), null keys left out."""
    per = _per_key(fact.where(F.col("customer_key").isNotNull() & F.col("employee_key").isNotNull()),
                   "customer_key", "employee_key")
    regions = dim_customers.select("customer_key", "region")
    labelled = lookup(per, regions, ["customer_key"], how="inner")
    labelled = lookup(labelled, _employee_attrs(dim_employees), ["employee_key"], how="inner")
    return (
        labelled.where(F.col("region").isNotNull() & F.col("employee_name").isNotNull())
        .groupBy("region", "employee_name").agg(F.sum("_n").cast("long").alias("orders"))
    )


def cube_points(star: DataFrame) -> DataFrame:
    """One point per order: employee, customer label, day, status, colour and hover label."""
    label = F.concat(
        F.lit(LABEL_EMPLOYEE), F.col("employee_name"),
        F.lit(LABEL_CUSTOMER), F.col("customer_and_company"),
        F.lit(LABEL_DATE), F.date_format("date", "yyyy-MM-dd"),
        F.lit(LABEL_STATUS), F.col("status"),
    )
    colour = F.when(F.col("status") == DELIVERED, F.lit(COLOUR_DELIVERED)).otherwise(F.lit(COLOUR_NOT_DELIVERED))
    return star.select("fact_key", "employee_name", "customer_and_company", "date", "status",
                       colour.alias("colour"), label.alias("label"))


def olap_cube(fact: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """Delivery measures over all subsets of (employee, customer, day), grand total included.

    The fact is reduced to one row per combination of all three. Coarser levels
    are then summed from the next finer one, so the orders are read once and no
    level copies more rows than the one below it has.
    """
    per = fact.groupBy("employee_key", "customer_key", "orderdate_key").agg(
        F.count(F.lit(1)).alias("total_orders"), F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("delivered")
    )
    per = lookup(per, _employee_attrs(dim_employees), ["employee_key"])
    per = lookup(per, _customer_attrs(dim_customers).select("customer_key", "customer_and_company"), ["customer_key"])
    per = lookup(per, _day_attrs(dim_temps).select("orderdate_key", "date"), ["orderdate_key"])
    dims = ["employee_name", "customer_and_company", "date"]

    def level(finer: DataFrame, *kept: str) -> DataFrame:
        """Sums per ``kept``; grouping_level has a bit for each column summed over, the last column's lowest."""
        summed = sum(4 >> i for i, c in enumerate(dims) if c not in kept)
        sums = finer.groupBy(*kept).agg(F.sum("total_orders").alias("total_orders"), F.sum("delivered").alias("delivered"))
        if not kept:  # nothing to sum up gives no grand total
            sums = sums.where("total_orders is not null")
        return sums.select(*[F.col(c) if c in kept else F.lit(None).cast(per.schema[c].dataType).alias(c) for c in dims],
                           F.lit(summed).alias("grouping_level"), "total_orders", "delivered")

    employee, customer, day = dims
    finest = materialize(level(per, *dims), "cube")
    pairs = materialize(level(finest, employee, customer).unionByName(level(finest, employee, day))
                        .unionByName(level(finest, customer, day)), "cube-pairs")
    of = lambda n: pairs.where(F.col("grouping_level") == n)
    days = level(of(4), day)
    out = finest.unionByName(pairs).unionByName(level(of(1), employee)).unionByName(level(of(4), customer)) \
        .unionByName(days).unionByName(level(days))
    return out.withColumn("not_delivered", F.col("total_orders") - F.col("delivered"))
