"""How customers and orders develop over time: retention, open orders, order states, late shipments.

Each report first counts per customer, so that a customer with a large share of
all orders is one row per month or pair of days before anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import percent_rate
from ordermart.session import materialize

# What an order's state consists of; when and where it landed is no part of it.
ORDER_STATE = ["customerid", "employeeid", "orderdate", "requireddate", "shippeddate", "shipvia", "freight",
               "shipname", "shipcity", "shipcountry"]


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of customers' first orders, how many of them order in each later month.

    months_since counts calendar months from the first one, which is 0; months
    in which nobody of the cohort ordered do not appear. Orders without a date or
    a customer are left out.
    """
    month = (F.year("orderdate") * 12 + F.month("orderdate") - 1).alias("month")
    per = fact.where("orderdate is not null and customer_key is not null").groupBy("customer_key", month).agg(
        F.count(F.lit(1)).alias("orders"))
    # A customer has one row per month here.
    per = per.withColumn("first", F.min("month").over(Window.partitionBy("customer_key")))
    found = per.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return found.withColumn("cohort_size", size).select(
        cohort.alias("cohort"), "months_since", "cohort_size", "active_customers", "orders",
        percent_rate(F.col("active_customers"), F.col("cohort_size")).alias("retained_percent"))


def open_orders_by_day(fact: DataFrame, dim_customers: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Per day and customer country the orders placed, closed and still open at its end.

    An order closes on its ship day, on its order day if it shipped before, and
    never without a ship date. Every country with orders has a row for every day
    of the calendar. Orders without a customer or country are a group of their own.
    """
    opened, shipped = F.to_date("orderdate"), F.to_date("shippeddate")
    closed = F.when(shipped.isNotNull(), F.greatest(shipped, opened))
    per = fact.where("orderdate is not null").groupBy("customer_key", opened.alias("opened"), closed.alias("closed")).agg(
        F.count(F.lit(1)).alias("n"))
    per = per.join(dim_customers.select("customer_key", "country"), "customer_key", "left") \
        .groupBy("country", "opened", "closed").agg(F.sum("n").alias("n"))
    zero = F.lit(0).cast("long")
    placed = per.select("country", F.col("opened").alias("date"), F.col("n").alias("placed"), zero.alias("closed"))
    ended = per.where(F.col("closed") <= F.lit(last_day).cast("date")).select(
        "country", F.col("closed").alias("date"), zero.alias("placed"), F.col("n").alias("closed"))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    quiet = per.select("country").distinct().select("country", F.explode(days).alias("date"), zero.alias("placed"), zero.alias("closed"))
    daily = placed.unionByName(ended).unionByName(quiet).groupBy("date", "country").agg(
        F.sum("placed").alias("placed"), F.sum("closed").alias("closed"))
    # One row per day of the calendar in each group.
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_orders", F.sum(F.col("placed") - F.col("closed")).over(so_far))


def order_history(db_orders: DataFrame) -> DataFrame:
    """Every state of each database order, with the time from which and until which it held.

    Of rows that landed at the same time the one with the largest ``load_seq``
    counts. A row that changes nothing continues its version; a return to an
    earlier state is a new one. valid_to is null for the state that still holds.
    """
    # An order lands a few times at most. All steps use the same grouping and order, and so one shuffle.
    per_order = Window.partitionBy("orderid").orderBy("loaded_at", "load_seq")
    state = F.struct(*ORDER_STATE)
    rows = db_orders.select("orderid", "loaded_at", "load_seq", state.alias("state"))
    later = F.lead(F.struct("loaded_at")).over(per_order)
    rows = rows.withColumn("_later", later).where(F.col("_later").isNull() | ~F.col("_later.loaded_at").eqNullSafe(F.col("loaded_at")))
    before = F.lag("state").over(per_order)
    rows = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("state")))
    return rows.select(
        "orderid", F.row_number().over(per_order).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(per_order).alias("valid_to"), "state.*")


# Orders that a group's own late share must outweigh before it counts more than that of the wider group.
PRIOR_ORDERS = 50


def late_shipment_risk(db_orders: DataFrame) -> DataFrame:
    """How likely each order of the latest year is to ship after its required day.

    Learned from all earlier orders that have shipped, by what is known when an
    order is placed: the days left until it is required, then its shipper, then
    its country. Each narrower group's late share is drawn towards that of the
    wider one, the more so the fewer orders it has. Orders without an order or a
    required date are left out. Without earlier shipped orders there is no result.
    """
    late = F.when(F.col("shippeddate").isNotNull(), (F.to_date("shippeddate") > F.to_date("requireddate")).cast("int"))
    orders = db_orders.where("orderdate is not null and requireddate is not null").dropDuplicates(["load_seq"]).select(
        "load_seq", "orderid", F.year("orderdate").alias("year"), F.datediff(F.to_date("requireddate"), F.to_date("orderdate")).alias("days"),
        F.coalesce("shipvia", F.lit(-1)).alias("shipvia"), F.coalesce("shipcountry", F.lit("")).alias("shipcountry"), late.alias("late"))
    latest = orders.agg(F.max("year")).first()[0]
    known = ["days", "shipvia", "shipcountry"]
    counts = materialize(orders.where((F.col("year") < F.lit(latest)) & F.col("late").isNotNull()).groupBy(*known).agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late")), "late-counts")
    total = counts.agg(F.sum("late") / F.sum("n")).first()[0]
    if total is None:
        return orders.where(F.lit(False)).select("load_seq", "orderid", "late", F.lit(0.0).alias("risk"))
    scored = orders.where(F.col("year") == F.lit(latest)).withColumn("risk", F.lit(float(total)))
    for width in range(1, len(known) + 1):
        group = known[:width]
        # Written, as Spark does not split a join with a table that was just grouped by the same key.
        shares = materialize(counts.groupBy(*group).agg(F.sum("n").alias("_n"), F.sum("late").alias("_late")), "late-shares")
        # Days alone say most; their share needs no wider one to lean on.
        prior = F.lit(PRIOR_ORDERS if width > 1 else 0)
        share = (F.col("_late") + prior * F.col("risk")) / (F.col("_n") + prior)
        scored = scored.join(shares, group, "left").withColumn("risk", F.coalesce(share, "risk")).drop("_n", "_late")
    return scored.select("load_seq", "orderid", "late", "risk")
