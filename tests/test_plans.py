"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

from ordermart import jobs, session
from ordermart.operators.numbering import slice_count
from ordermart.plans import conform, reporting, staging, warehouse
from ordermart.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator directly below each single-partition exchange."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            out.append(lines[i + 1])
    return out


def test_fact_plan_stays_in_the_jvm_and_never_funnels_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = jobs.built_warehouse(spark, root)
    raw = RawTables(spark, root)
    resolved = warehouse.resolve_orders(raw.db_orders, raw.wb_orders, raw.db_customers, raw.db_employees,
                                        wh.dim_customers, wh.dim_employees, wh.dim_temps)
    plan = _plan(warehouse.fact_orders(resolved))
    assert not any(node in plan for node in PYTHON_NODES)
    # Global windows only ever see aggregated rows (one per slice or partition).
    assert all("Aggregate" in below for below in _single_partition_inputs(plan))


def test_summaries_read_only_the_columns_they_need(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.kpi_by_country(spark, root))
    assert "ReadSchema: struct<customer_key:bigint,delivered:int>" in plan or \
        "struct<customer_key:bigint,delivered:int>" in plan
    assert "BroadcastHashJoin" in plan
    assert "PartialAggregate" in plan or plan.count("HashAggregate") >= 2


def test_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = RawTables(spark, root)
    candidates = conform.union_customer_sources(raw.db_customers, raw.wb_customers)
    from ordermart.operators.dedup import keep_first

    plan = _plan(keep_first(candidates, ["company_norm"], ["source_rank", "load_seq"]))
    assert plan.count("WindowGroupLimit") >= 2


def test_numbering_windows_see_only_aggregated_rows(spark, data_dir):
    from pyspark.sql import functions as F

    from ordermart.operators.numbering import number_by_position

    root = os.path.join(data_dir, "sf0.001")
    raw = RawTables(spark, root)
    rows = warehouse.order_rows(raw.db_orders, raw.wb_orders)
    positions = raw.db_orders.select(F.lit(0).alias("source_rank"), "load_seq").unionByName(
        raw.wb_orders.select(F.lit(1).alias("source_rank"), "load_seq"))
    plan = _plan(number_by_position(rows, "source_rank", "load_seq", "copies", "k", positions=positions))
    below = _single_partition_inputs(plan)
    assert below and all("Aggregate" in line for line in below)
    assert not any(node in plan for node in PYTHON_NODES)


def test_orders_are_shuffled_once_to_be_numbered(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(warehouse.order_rows(raw.db_orders, raw.wb_orders))
    assert "Exchange" not in plan and "Aggregate" not in plan
    # Copies that fill whole slices are the only rows that are grouped.
    assert "Aggregate" in _plan(warehouse.order_rows(raw.db_orders, raw.wb_orders, [5]))


def test_shuffles_start_with_partitions_for_the_size_of_the_tables(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 2_000)
    try:
        jobs.write_warehouse(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "out"))
        parts = session.shuffle_partitions(spark)
        assert parts > int(spark.conf.get("spark.sql.shuffle.partitions")) and slice_count(spark) == 4 * parts
        session.spread_shuffles(spark, 1)
        assert session.shuffle_partitions(spark) == parts
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS_CONF)


def test_labelling_orders_does_not_sort_them(spark, data_dir, tmp_path):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        wh = jobs.write_warehouse(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "out"))
        view = reporting.star_view(wh.fact_orders, wh.dim_customers, wh.dim_employees, wh.dim_temps)
        assert len(view.collect()) == wh.fact_orders.count()
        final = _plan(view).split("Initial Plan")[0]
        assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.unset(session.HASHED_PARTITION_CONF)
        spark.conf.unset(session.FIRST_PARTITIONS_CONF)


def test_employee_numbers_pass_no_name_folding(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(staging.consolidate_orders(raw.db_orders, staging.stage_orders(raw.wb_orders)))
    assert "translate(coalesce(customerid" in plan and "translate(coalesce(cast(employeeid" not in plan
