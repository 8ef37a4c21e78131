"""Warehouse invariants on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _build(spark, root, out, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return jobs.write_warehouse(spark, root, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_fact_keeps_every_order_and_keys_are_gapless(spark, odd, tmp_path):
    wh = _build(spark, odd, str(tmp_path / "wh"), 8)
    orders = (spark.read.parquet(f"{odd}/db_orders.parquet").count()
              + spark.read.parquet(f"{odd}/wb_orders.parquet").count())
    fact = wh.fact_orders
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.min("fact_key").alias("lo"), F.max("fact_key").alias("hi"),
                     F.count_distinct("fact_key").alias("d")).first()
    assert (stats.n, stats.lo, stats.hi, stats.d) == (orders, 1, orders, orders)
    for dim, key, norm in ((wh.dim_customers, "customer_key", "company_norm"),
                           (wh.dim_employees, "employee_key", "emp_norm")):
        s = dim.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                    F.count_distinct(norm).alias("names")).first()
        assert (s.lo, s.hi, s.names) == (1, s.n, s.n)
        # Keys follow code-point order of the name key.
        ordered = [r[norm] for r in dim.orderBy(key).select(norm).collect()]
        assert ordered == sorted(ordered, key=lambda v: v.encode("utf-8"))
    # Database rows come first, each source in landing order.
    seq = fact.select("fact_key", "source").orderBy("fact_key").collect()
    sources = [r.source for r in seq]
    assert sources == sorted(sources, key=lambda s: 0 if s == "sql" else 1)


def test_results_do_not_depend_on_partition_count(spark, odd, tmp_path):
    a = _build(spark, odd, str(tmp_path / "p3"), 3)
    b = _build(spark, odd, str(tmp_path / "p11"), 11)
    for name in ("dim_customers", "dim_employees", "dim_temps", "fact_orders"):
        left, right = a.table(name), b.table(name)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0, name
