"""Lookups keep every row, and Spark splits the keys that hold most of them."""

from __future__ import annotations

import contextlib

from ordermart.operators.lookup import lookup, reduce_to_last
from ordermart.plans.warehouse import order_party_names

# Sizes from which a partition counts as skewed, lowered to fit a small test.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextlib.contextmanager
def _small_tables_count_as_large(spark):
    before = {k: spark.conf.get(k) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _is_split(df) -> bool:
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_key_and_a_hot_null_key_are_split(spark):
    with _small_tables_count_as_large(spark):
        for hot in ("'HOT'", "null"):
            left = spark.range(0, 200_000, 1, 8).selectExpr("id seq", f"if(id % 2 = 0, {hot}, concat('K', id % 997)) k")
            right = spark.range(900).selectExpr("concat('K', id) k", "id name").union(spark.sql("select 'HOT', -1L"))
            out = lookup(left, right, ["k"])
            assert len(out.collect()) == 200_000
            assert _is_split(out)


def test_names_of_a_customer_with_half_of_all_orders_are_looked_up_in_several_tasks(spark):
    with _small_tables_count_as_large(spark):
        orders = spark.range(0, 200_000, 1, 8).selectExpr(
            "id orderid", "id load_seq", "if(id % 2 = 0, 'HOT', concat('K', id % 997)) customerid", "id % 50 employeeid")
        customers = spark.range(2_000).selectExpr("if(id = 0, 'HOT', concat('K', id % 900)) customerid", "concat('Name ', id) companyname", "id load_seq")
        employees = spark.range(50).selectExpr("id employeeid", "'Ann' firstname", "concat('B', id) lastname", "id load_seq")
        out = order_party_names(orders, customers, employees)
        rows = out.collect()
        assert len(rows) == 200_000 and {r.company_norm for r in rows if r.customerid == "HOT"} == {"name 0"}
        assert _is_split(out)


def test_reduce_to_last_keeps_the_latest_row_nulls_included(spark):
    df = spark.createDataFrame([("A", "first", 1), ("A", None, 5), ("B", "only", 2), (None, "x", 9)],
                               "id string, name string, seq long")
    got = {r.id: r.name for r in reduce_to_last(df, "id", "seq", ["name"]).collect()}
    assert got == {"A": None, "B": "only"}
