"""Orders as they stand now, kept up to date load by load.

Two tables are stored side by side: the standing row of every order, and the
number of every customer name seen so far. A load is merged into both at once.
Merging keeps the latest row and numbers only new names, so a load that is
merged twice changes nothing.

Orders are stored in parts by ranges of their numbers. A load rewrites the parts
it has orders in; all others stay where earlier loads wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import match_key
from ordermart.operators.lookup import lookup, reduce_to_last
from ordermart.operators.numbering import number_rows

ORDERS_SCHEMA = (
    "orderid long, customerid string, company_norm string, employeeid long, orderdate timestamp_ntz, "
    "shippeddate timestamp_ntz, freight double, loaded_at timestamp_ntz, load_seq long"
)
# Order numbers per part: about 100 MB, which one task writes.
PART_ORDERS = 1_000_000
CUSTOMER_KEYS_SCHEMA = "company_norm string, customer_key long"
_STORED = ["orderid", "customerid", "company_norm", "employeeid", "orderdate", "shippeddate", "freight", "loaded_at", "load_seq"]


def part_of(orderid: str, size: int = PART_ORDERS) -> Column:
    """The number of the part an order is stored in."""
    return F.coalesce(F.expr(f"{orderid} div {size}"), F.lit(-1)).cast("long")


def named_orders(db_orders: DataFrame, db_customers: DataFrame) -> DataFrame:
    """Database orders with the match key of their customer's name; '' without one."""
    names = reduce_to_last(db_customers, "customerid", "load_seq", ["companyname"]).select(
        "customerid", match_key("companyname").alias("_name"))
    return lookup(db_orders, names, ["customerid"]).withColumn("company_norm", F.coalesce("_name", F.lit(""))).select(*_STORED)


def merge_customer_keys(keys: DataFrame, load: DataFrame) -> DataFrame:
    """``keys`` and the names that ``load`` brings first, numbered on in code-point order."""
    new = load.select("company_norm").distinct().join(keys, "company_norm", "left_anti")
    highest = keys.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    numbered = number_rows(new, ["company_norm"], "customer_key")
    return keys.unionByName(numbered.withColumn("customer_key", F.col("customer_key") + highest))


def merge_orders(current: DataFrame, load: DataFrame) -> DataFrame:
    """Per order the whole row loaded last; of rows loaded together, the one that landed last."""
    rows = current.unionByName(load)
    return rows.groupBy("orderid").agg(
        F.max_by(F.struct(*_STORED[1:]), F.struct("loaded_at", "load_seq")).alias("_row")).select("orderid", "_row.*")


def current_orders(current: DataFrame, keys: DataFrame) -> DataFrame:
    """The standing orders with their customer's key and whether they were delivered."""
    return lookup(current, keys, ["company_norm"]).select(
        "orderid", "customerid", "company_norm", "customer_key", "employeeid", "orderdate", "shippeddate",
        F.col("shippeddate").isNotNull().cast("int").alias("delivered"), "freight", "loaded_at")
