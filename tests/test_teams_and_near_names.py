"""Teams, nearly equal names and merged loads on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.current_orders import ORDERS_SCHEMA
from ordermart.plans.teams import manager_rollup
from ordermart.session import superseded_runs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = i
        new = [i]
        for j, y in enumerate(b, 1):
            left = min(left + 1, row[j] + 1, row[j - 1] + (x != y))
            new.append(left)
        row = new
    return row[-1]


def test_teams_follow_long_lines_and_cycles(spark):
    # 1 <- 2 <- ... <- 40; 50, 51 and 52 report to each other in a ring, 53 to 51; 60 to himself; 70 to nobody known.
    boss = {i: i - 1 for i in range(2, 41)} | {1: None, 50: 51, 51: 52, 52: 50, 53: 51, 60: 60, 70: 99}
    rows = [(e, b, 2) for e, b in boss.items()] + [(3, 70, 1)]
    employees = spark.createDataFrame(rows, "employeeid long, reportsto long, load_seq long")
    day = dt.datetime(2006, 1, 9)
    orders = spark.createDataFrame([(40, day), (40, None), (53, day), (60, None), (99, day), (None, day)],
                                   "employeeid long, shippeddate timestamp_ntz")
    found = {r[0]: tuple(r[1:]) for r in manager_rollup(employees, orders).collect()}
    assert found == {i: (41 - i, 2, 1, 1) for i in range(1, 41)} | {i: (4, 1, 1, 0) for i in (50, 51, 52)} | {
        53: (1, 1, 1, 0), 60: (1, 1, 0, 1), 70: (1, 0, 0, 0)}
    assert manager_rollup(employees.limit(0), orders).count() == 0


def test_a_load_rewrites_only_the_parts_it_touches(spark, tmp_path):
    spark.conf.set("ordermart.output.root", str(tmp_path))
    try:
        day = dt.datetime(2006, 1, 9)
        load = lambda *rows: spark.createDataFrame([(i, "c", name, 1, day, None, freight, day + dt.timedelta(late), 1)
                                                    for i, name, freight, late in rows], ORDERS_SCHEMA)
        first = jobs.merge_order_load(spark, "made-up", load((1, "a", 1.0, 0), (12, "b", 2.0, 0), (None, "b", 3.0, 0)), None, 10)
        second = jobs.merge_order_load(spark, "made-up", load((12, "a", 4.0, 1), (13, "c", 5.0, 1), (12, "b", 6.0, 0)), first, 10)
        parts = {r.part: r.folder for r in spark.read.parquet(f"{second}/parts").collect()}
        assert {n: f.startswith(second) for n, f in parts.items()} == {-1: False, 0: False, 1: True}
        stored = spark.read.schema(ORDERS_SCHEMA).parquet(*parts.values())
        assert {(r.orderid, r.freight) for r in stored.collect()} == {(1, 1.0), (12, 4.0), (13, 5.0), (None, 3.0)}
        # The first run's folder still holds parts in use.
        assert superseded_runs(spark, "made-up", dt.timedelta(0)) == []
    finally:
        spark.conf.unset("ordermart.output.root")


def test_merging_loads_again_changes_nothing(spark, data_dir, tmp_path):
    spark.conf.set("ordermart.output.root", str(tmp_path))
    try:
        first = jobs.incremental_orders(spark, f"{data_dir}/sf0.001")
        again = jobs.incremental_orders(spark, f"{data_dir}/sf0.001")
        assert first.count() > 0 and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
        assert first.where(F.col("customer_key").isNull()).isEmpty()
    finally:
        spark.conf.unset("ordermart.output.root")


def test_loads_read_orders_that_are_named_already(spark, data_dir, tmp_path, monkeypatch):
    plans, merge = [], jobs.merge_order_load

    def noted(spark, root, load, stored):
        plans.append(load._jdf.queryExecution().optimizedPlan().toString())
        return merge(spark, root, load, stored)

    monkeypatch.setattr(jobs, "merge_order_load", noted)
    spark.conf.set("ordermart.output.root", str(tmp_path))
    try:
        jobs.incremental_orders(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.unset("ordermart.output.root")
    assert plans and not any("Join" in plan for plan in plans)
