"""Customer entities across sources, and approximate order statistics.

``customer_entity_clusters`` links customer rows of both sources wherever a
database ID, a workbook's own ID, or a non-empty company match key is shared,
and follows those links transitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import month_bucket
from ordermart.functions.text import concat_filled, match_key
from ordermart.operators.components import connected_components
from ordermart.operators.lookup import lookup
from ordermart.operators.numbering import number_by_position
from ordermart.plans.conform import SOURCE_EXCEL, SOURCE_RANK, SOURCE_SQL

# Relative standard deviation asked of the distinct-customer sketch; the
# estimate then stays well within 5% of the exact count.
DISTINCT_RSD = 0.01


def _nodes(db: DataFrame, wb: DataFrame, db_id: str, db_name: Column, wb_name: Column) -> DataFrame:
    """One node per distinct (source, load_seq): its ID within its own source and its name key."""
    shape = lambda df, source, scope, own_id, name: df.dropDuplicates(["load_seq"]).select(
        F.lit(source).alias("source"), F.lit(SOURCE_RANK[source]).alias("source_rank"), "load_seq",
        # A struct, so that no text in one part can look like another part.
        F.when(own_id.isNotNull(), F.struct(F.lit(source).alias("source"), scope.alias("scope"), own_id.alias("id"))).alias("id_link"),
        F.nullif(name, F.lit("")).alias("name_link"))
    nodes = shape(db, SOURCE_SQL, F.lit(""), F.col(db_id).cast("string"), db_name).unionByName(
        shape(wb, SOURCE_EXCEL, F.coalesce("workbook", F.lit("")), F.col("id"), wb_name))
    # Node ids follow (source_rank, load_seq), so the smallest id of a
    # component is its first row in priority order.
    return number_by_position(nodes.withColumn("_one", F.lit(1)), "source_rank", "load_seq", "_one",
                              "node_id").drop("_one")


def _clusters(nodes: DataFrame) -> DataFrame:
    """Each node with the first row and the size of its component."""
    labelled = connected_components(nodes, "node_id", ["id_link", "name_link"])
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    heads = labelled.where("node_id = component").select(
        "component", F.col("source").alias("cluster_source"), F.col("load_seq").alias("cluster_load_seq"))
    return lookup(lookup(labelled, heads, ["component"]), sizes, ["component"]).select(
        "source", "load_seq", "cluster_source", "cluster_load_seq", F.col("cluster_size").cast("long"))


def customer_nodes(db_customers: DataFrame, wb_customers: DataFrame) -> DataFrame:
    """Customer rows of both sources with what links them."""
    return _nodes(db_customers, wb_customers, "customerid", match_key("companyname"), match_key("company"))


def customer_entity_clusters(db_customers: DataFrame, wb_customers: DataFrame) -> DataFrame:
    """Each customer row with the first row and size of its entity."""
    return _clusters(customer_nodes(db_customers, wb_customers))


def employee_entity_clusters(db_employees: DataFrame, wb_employees: DataFrame) -> DataFrame:
    """Each employee row with the first row and size of its entity.

    Numbers link rows within the database or one workbook only; between
    sources equal numbers may be different people.
    """
    return _clusters(_nodes(db_employees, wb_employees, "employeeid", match_key(concat_filled("firstname", "lastname")),
                            match_key(concat_filled("first_name", "last_name"))))


def approx_active_customers_by_month(fact: DataFrame) -> DataFrame:
    """Orders per month (exact) and distinct customers per month (sketch estimate)."""
    return (
        fact.where(F.col("orderdate").isNotNull())
        .groupBy(month_bucket("orderdate").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("active_customers"),
        )
    )


def approx_lead_time_quantiles(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer country: orders, and median and 90th percentile of order-to-ship days.

    Orders are counted per customer and number of days before they meet the
    customers, and quantiles are read from the running counts of a country's
    days, so they are exact; few different numbers of days occur.
    """
    days = fact.where("orderdate is not null and shippeddate is not null and customer_key is not null").groupBy(
        "customer_key", F.datediff(F.to_date("shippeddate"), F.to_date("orderdate")).alias("days")).agg(F.count(F.lit(1)).alias("n"))
    counts = lookup(days, dim_customers.select("customer_key", "country"), ["customer_key"], how="inner") \
        .where("country is not null").groupBy("country", "days").agg(F.sum("n").alias("n"))
    country = Window.partitionBy("country")
    ranked = counts.select("country", "days", F.sum("n").over(country.orderBy("days")).alias("rank"), F.sum("n").over(country).alias("orders"))
    reached = lambda tenths: F.min(F.when(10 * F.col("rank") >= tenths * F.col("orders"), F.col("days"))).cast("double")
    return ranked.groupBy("country").agg(F.max("orders").alias("orders"), reached(5).alias("p50_days"), reached(9).alias("p90_days"))


def golden_customers(candidates: DataFrame, clusters: DataFrame, fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One record per customer entity, its gaps filled from its other rows, with its order counts.

    Each value is the first non-null one among the entity's rows, database rows
    first, then in landing order. ``candidates`` has the customer rows of both
    sources, ``clusters`` the entity of each. Orders of customers without a name
    belong to no entity.
    """
    entity = ["cluster_source", "cluster_load_seq"]
    values = ["companyname", "region", "city", "country", "phone", "fax"]
    rows = candidates.join(clusters, ["source", "load_seq"])
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("source_rank", "load_seq", F.col(c).alias("value"))))["value"].alias(c)
    records = rows.groupBy(*entity).agg(F.max("cluster_size").alias("members"), *map(first, values))
    # Every name lies in one entity.
    names = rows.where("company_norm <> ''").groupBy("company_norm").agg(F.min(F.struct(*entity)).alias("entity"))
    orders = fact.where("customer_key is not null").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered").alias("delivered"))
    orders = orders.join(dim_customers.select("customer_key", "company_norm"), "customer_key").join(names, "company_norm") \
        .groupBy(F.col("entity.cluster_source").alias("cluster_source"),
                 F.col("entity.cluster_load_seq").alias("cluster_load_seq")) \
        .agg(F.sum("total_orders").alias("total_orders"), F.sum("delivered").alias("delivered"))
    return records.join(orders, entity, "left").select(
        *entity, "members", *values, F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"))
