"""Star-schema warehouse: customer, employee and calendar dimensions plus the order fact.

All steps are DataFrame transformations; only the one-row calendar bounds and
per-partition counts ever reach the driver.

* Dimensions keep one whole row per match key - database rows first, then
  input order - and number the keys 1..N in code-point order of the key.
* The fact keeps every order row of both sources. Database orders name their
  parties by ID, workbook orders by display name. A table of all IDs and names
  says which dimension key each has - by name first and, for IDs, by the ID as
  a fallback - so that one join per party resolves the orders of both.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    clean_amount,
    date_key,
    parse_amount_text,
    parse_workbook_datetime,
    weekday_name,
)
from ordermart.functions.text import concat_filled, match_key
from ordermart.operators.dedup import keep_first
from ordermart.operators.lookup import lookup, reduce_to_last
from ordermart.operators.numbering import even_cuts, number_by_position, number_rows, slice_count
from ordermart.session import materialize
from ordermart.plans.conform import (
    SOURCE_EXCEL,
    SOURCE_RANK,
    SOURCE_SQL,
    union_customer_sources,
    union_employee_sources,
)

DIM_CUSTOMER_COLUMNS = ["customer_key", "customerid", "companyname", "company_norm", "region", "city",
                        "country", "phone", "fax", "source"]
DIM_EMPLOYEE_COLUMNS = ["employee_key", "employeeid", "firstname", "lastname", "title", "emp_norm", "source"]
DIM_TEMPS_COLUMNS = ["date", "date_key", "year", "month", "day", "weekday"]
FACT_COLUMNS = ["fact_key", "orderid", "source", "orderdate", "orderdate_key", "shippeddate",
                "shippeddate_key", "customer_key", "employee_key", "delivered", "freight",
                "company_norm", "employee_norm"]
# Days covered when no order date exists at all.
FALLBACK_WINDOW_DAYS = 365


# ---------------------------------------------------------------- dimensions

def dim_customers(db_customers: DataFrame, wb_customers: DataFrame) -> DataFrame:
    """One row per company match key, database first, keyed in key order."""
    candidates = union_customer_sources(db_customers, wb_customers)
    winners = keep_first(candidates, ["company_norm"], ["source_rank", "load_seq"])
    numbered = number_rows(winners, ["company_norm"], "customer_key")
    return numbered.select(*DIM_CUSTOMER_COLUMNS)


def dim_employees(db_employees: DataFrame, wb_employees: DataFrame) -> DataFrame:
    """One row per full-name match key, database first, keyed in key order."""
    candidates = union_employee_sources(db_employees, wb_employees)
    winners = keep_first(candidates, ["emp_norm"], ["source_rank", "load_seq"])
    numbered = number_rows(winners, ["emp_norm"], "employee_key")
    return numbered.select(*DIM_EMPLOYEE_COLUMNS)


def order_date_bounds(db_orders: DataFrame, wb_orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """First and last order day over both sources, or a window ending at ``as_of``.

    Nulls and unparsable values are ignored in either source; the fallback
    applies only when no order date exists at all.
    """
    as_of = as_of or dt.date.today()
    db_days = db_orders.select(F.to_date("orderdate").alias("day"))
    wb_days = wb_orders.select(F.to_date(parse_workbook_datetime("order_date")).alias("day"))
    per_source = [d.agg(F.min("day").alias("lo"), F.max("day").alias("hi")) for d in (db_days, wb_days)]
    both = per_source[0].unionByName(per_source[1]).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    end = F.lit(as_of)
    return both.select(
        F.when(F.col("lo").isNull(), F.date_sub(end, FALLBACK_WINDOW_DAYS)).otherwise(F.col("lo")).alias("first_day"),
        F.when(F.col("hi").isNull(), end).otherwise(F.col("hi")).alias("last_day"),
    )


def calendar(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every day from ``first_day`` to ``last_day``, both included, with its attributes."""
    days = (last_day - first_day).days + 1
    return (
        spark.range(0, max(days, 0))
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("date"))
        .select(
            "date",
            date_key("date").alias("date_key"),
            F.year("date").cast("int").alias("year"),
            F.month("date").cast("int").alias("month"),
            F.dayofmonth("date").cast("int").alias("day"),
            weekday_name("date").alias("weekday"),
        )
    )


def dim_temps(db_orders: DataFrame, wb_orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Gapless daily calendar spanning the order days of both sources."""
    bounds = order_date_bounds(db_orders, wb_orders, as_of).first()
    return calendar(db_orders.sparkSession, bounds["first_day"], bounds["last_day"])


def calendar_bounds(dim_temps_df: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = dim_temps_df.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


# -------------------------------------------------------------- order keys

def _party_name_tables(db_customers: DataFrame, db_employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ID to match-key tables from the database parties, one row per ID.

    For an ID listed several times the row with the largest ``load_seq`` wins.
    Both are written, so that Spark can split joins where one ID has very many
    orders; it does not split a join with a table that was just grouped by the
    same key.
    """
    customers = reduce_to_last(db_customers, "customerid", "load_seq", ["companyname"]).select(
        "customerid", match_key("companyname").alias("company_norm")
    )
    employees = reduce_to_last(db_employees, "employeeid", "load_seq", ["firstname", "lastname"]).select(
        "employeeid", match_key(concat_filled("firstname", "lastname")).alias("employee_norm")
    )
    return materialize(customers, "customer-names"), materialize(employees, "employee-names")


def order_party_names(db_orders: DataFrame, db_customers: DataFrame, db_employees: DataFrame) -> DataFrame:
    """Match keys of each database order's customer and employee, looked up by ID.

    The lookups use the database tables before deduplication. A miss or a
    null ID gives ''.
    """
    orders = db_orders.select("orderid", "load_seq", "customerid", "employeeid")
    customers, employees = _party_name_tables(db_customers, db_employees)
    named = lookup(lookup(orders, customers, ["customerid"]), employees, ["employeeid"])
    return named.select("orderid", "load_seq", "customerid", "employeeid", F.coalesce("company_norm", F.lit("")).alias("company_norm"),
                        F.coalesce("employee_norm", F.lit("")).alias("employee_norm"))


def order_rows(db_orders: DataFrame, wb_orders: DataFrame, crowded: Sequence[int] = ()) -> DataFrame:
    """Landed order rows of both sources in one shape, with the number of copies each stands for.

    Each source is brought into shape by itself, so that database rows never
    pass the parsers of workbook cells. A row landed twice repeats whole, so rows
    with equal (source, load_seq) are copies. Those at the positions ``crowded``
    become one row, by an aggregate that first counts inside each task, so that
    even copies that make up a large share of all rows never reach one task
    whole. All others stay rows of their own, which saves grouping every order.
    """
    db = db_orders.select(
        F.col("orderid").cast("string").alias("orderid"), F.lit(SOURCE_SQL).alias("source"),
        F.lit(SOURCE_RANK[SOURCE_SQL]).cast("int").alias("source_rank"), "load_seq",
        F.col("orderdate").cast("timestamp_ntz").alias("orderdate"), F.col("shippeddate").cast("timestamp_ntz").alias("shippeddate"),
        clean_amount("freight").alias("freight"), _id_probe("customerid").alias("_customer"), _id_probe("employeeid").alias("_employee"),
    )
    wb = wb_orders.select(
        F.col("order_id").alias("orderid"), F.lit(SOURCE_EXCEL).alias("source"),
        F.lit(SOURCE_RANK[SOURCE_EXCEL]).cast("int").alias("source_rank"), "load_seq",
        parse_workbook_datetime("order_date").alias("orderdate"), parse_workbook_datetime("shipped_date").alias("shippeddate"),
        parse_amount_text("shipping_fee").alias("freight"), _name_probe("customer").alias("_customer"), _name_probe("employee").alias("_employee"),
    )
    rows, one = db.unionByName(wb), F.lit(1).cast("long")
    if not crowded:
        return rows.withColumn("copies", one)
    is_crowded = F.col("load_seq").isin(list(crowded))
    return rows.where(~is_crowded).withColumn("copies", one).unionByName(
        rows.where(is_crowded).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")))


def _is_sql() -> Column:
    return F.col("source") == SOURCE_SQL


def _id_probe(id_col: str) -> Column:
    """What a database order is looked up by in ``party_keys``.

    Orders without an ID get a probe of their own each, which matches nothing
    and spreads them over all tasks.
    """
    return F.coalesce(F.concat(F.lit("i"), F.col(id_col).cast("string")), F.concat(F.lit("?"), F.col("load_seq").cast("string")))


def _name_probe(name_col: str) -> Column:
    """What a workbook order is looked up by in ``party_keys``."""
    return F.concat(F.lit("n"), match_key(name_col))


def party_keys(listed: DataFrame, dim: DataFrame, dim_norm: str, dim_key: str, dim_id: str,
               id_fallback: bool = True) -> DataFrame:
    """(_probe, _norm, _key, _via): every source ID and every name with its dimension key and how it was found.

    ``listed`` has the IDs of the database with their match keys, in this
    order. An ID's key is that of its name; where the name is not in the
    dimension, it is the largest key of the dimension rows with that ID, of
    either source. An ID the database does not list has an empty name.
    """
    names = dim.select(F.col(dim_norm).alias("_norm"), F.col(dim_key).alias("_by_name"))
    by_id = dim.where(F.col(dim_id).isNotNull()).groupBy(F.col(dim_id).alias("_id")).agg(F.max(dim_key).alias("_by_id"))
    ids = listed.toDF("_id", "_norm").withColumn("_id", F.col("_id").cast("string")).join(by_id, "_id", "full") \
        .withColumn("_norm", F.coalesce("_norm", F.lit("")))
    fallback = F.col("_by_id") if id_fallback else F.lit(None).cast("long")
    of_ids = lookup(ids, names, ["_norm"]).select(
        F.concat(F.lit("i"), "_id").alias("_probe"), "_norm", F.coalesce("_by_name", fallback).cast("long").alias("_key"),
        F.when(F.col("_by_name").isNotNull(), F.lit("name")).when(fallback.isNotNull(), F.lit("id")).alias("_via"))
    of_names = names.select(F.concat(F.lit("n"), "_norm").alias("_probe"), "_norm", F.col("_by_name").cast("long").alias("_key"),
                            F.lit("name").alias("_via"))
    return materialize(of_ids.unionByName(of_names), "party-keys")


def _resolve_party(orders: DataFrame, keys: DataFrame, probe: str, norm: str, key: str, via: str) -> DataFrame:
    """Add a party's match key, dimension key and how it was found, by one join.

    A database order whose ID is null or unknown has an empty name, which may
    have a dimension row of its own.
    """
    nameless = keys.where("_probe = 'n'").first()
    missed = _is_sql() & F.col("_norm").isNull()
    return orders.join(keys, orders[probe] == keys["_probe"], "left").withColumns({
        key: F.when(missed, F.lit(nameless and nameless["_key"]).cast("long")).otherwise(F.col("_key")),
        via: F.when(missed, F.lit(nameless and "name").cast("string")).otherwise(F.col("_via")),
        norm: F.when(_is_sql(), F.coalesce("_norm", F.lit(""))).otherwise(F.substr(probe, F.lit(2))),
    }).drop("_probe", "_norm", "_key", "_via", probe)


def _day_key(ts_col: str, first_day: dt.date | None, last_day: dt.date | None):
    """Calendar key of a timestamp's day; null when the day is outside the calendar.

    The calendar is gapless, so a day between its first and last day always
    has a row, and that row's key is the day's yyyyMMdd number.
    """
    day = F.to_date(ts_col)
    if first_day is None or last_day is None:
        return F.lit(None).cast("int")
    inside = day.between(F.lit(first_day), F.lit(last_day))
    return F.when(inside, date_key(day))


# Copies of one order row expanded by a single output row at most.
COPIES_PER_CHUNK = 100_000


def _expand_copies(df: DataFrame) -> DataFrame:
    """One row per landed copy, with consecutive fact keys from ``_first_key``.

    Copies are cut into chunks of at most COPIES_PER_CHUNK, and the chunks
    are spread over tasks before they are expanded, so no task emits a whole
    large group of copies.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_PER_CHUNK))))
        .withColumn("_chunk_start", F.col("_chunk") * COPIES_PER_CHUNK)
        .withColumn("_chunk_len", F.least(F.lit(COPIES_PER_CHUNK), F.col("copies") - F.col("_chunk_start")))
        .repartition(n, "source_rank", "load_seq", "_chunk")
    )
    return (
        chunks.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_chunk_len") - 1)))
        .withColumn("fact_key", F.col("_first_key") + F.col("_chunk_start") + F.col("_copy"))
        .drop("_chunk", "_chunk_start", "_chunk_len", "_copy")
    )


def resolve_orders(db_orders: DataFrame, wb_orders: DataFrame, db_customers: DataFrame,
                   db_employees: DataFrame, dim_customers_df: DataFrame, dim_employees_df: DataFrame,
                   dim_temps_df: DataFrame, id_fallback: bool = True) -> DataFrame:
    """Every landed order row with customer, employee and day keys and how each was found.

    fact_key numbers the rows 1..N: database rows in input order, then
    workbook rows in input order. Where copies of one row fill whole slices of
    the input order, they are numbered as one row that takes as many keys, and
    expanded on a separate, rebalanced path.
    """
    first_day, last_day = calendar_bounds(dim_temps_df)
    positions = db_orders.select(F.lit(SOURCE_RANK[SOURCE_SQL]).alias("source_rank"), "load_seq").unionByName(
        wb_orders.select(F.lit(SOURCE_RANK[SOURCE_EXCEL]).alias("source_rank"), "load_seq"))
    cuts = even_cuts(positions, "load_seq", slice_count(db_orders.sparkSession))
    crowded = [int(cut) for cut, times in Counter(cuts).items() if times > 1]
    rows = number_by_position(order_rows(db_orders, wb_orders, crowded), "source_rank", "load_seq", "copies",
                              "_first_key", positions=positions, cuts=cuts)
    if crowded:
        # Written once: both the single-copy and the repeated path read it.
        rows = materialize(rows, "fact-rows")
    customers, employees = _party_name_tables(db_customers, db_employees)
    customer_keys = party_keys(customers, dim_customers_df, "company_norm", "customer_key", "customerid", id_fallback)
    employee_keys = party_keys(employees, dim_employees_df, "emp_norm", "employee_key", "employeeid", id_fallback)
    resolved = _resolve_party(rows, customer_keys, "_customer", "company_norm", "customer_key", "customer_via")
    resolved = _resolve_party(resolved, employee_keys, "_employee", "employee_norm", "employee_key", "employee_via").withColumns({
        "orderdate_key": _day_key("orderdate", first_day, last_day),
        "shippeddate_key": _day_key("shippeddate", first_day, last_day),
        "delivered": F.col("shippeddate").isNotNull().cast("int"),
    })
    if not crowded:
        return resolved.withColumnRenamed("_first_key", "fact_key").drop("copies")
    # Each path reads only its own rows: the copies filter reaches the scan.
    single = resolved.where(F.col("copies") == 1).withColumn("fact_key", F.col("_first_key"))
    repeated = _expand_copies(resolved.where(F.col("copies") > 1))
    return single.unionByName(repeated).drop("_first_key", "copies")


def fact_orders(resolved: DataFrame) -> DataFrame:
    """The order fact in its published shape."""
    return resolved.select(*FACT_COLUMNS)
