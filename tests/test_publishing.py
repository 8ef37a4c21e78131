"""Every run writes to its own folder and publishes by a pointer."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions.parsing import parse_workbook_datetime
from ordermart.functions.text import match_key
from ordermart.session import output_root, published


def test_inputs_with_equal_last_names_never_mix(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    other = os.path.join(scratch, "sf0.001")
    os.makedirs(other)
    for name in ("db_customers", "db_orders"):
        source = os.path.join(small, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, os.path.join(other, f"{name}.parquet"))
    assert output_root(spark, small) != output_root(spark, other)
    first = jobs.kpi_global(spark, small).first()
    assert jobs.kpi_global(spark, other).first() != first
    assert jobs.kpi_global(spark, small).first() == first


def test_a_rebuild_leaves_open_readers_alone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    open_reader = jobs.fact_orders(spark, root)
    before = published(spark, root, "warehouse")
    jobs.build_warehouse(spark, root)
    assert published(spark, root, "warehouse") != before
    assert open_reader.count() == jobs.fact_orders(spark, root).count()


def test_changed_raw_tables_are_built_again(spark, data_dir, scratch):
    orders = spark.read.parquet(os.path.join(data_dir, "sf0.001", "db_orders.parquet"))
    orders.limit(10).write.parquet(f"{scratch}/db_orders.parquet")
    assert jobs.fact_orders(spark, scratch).count() == 10
    orders.limit(5).write.mode("append").parquet(f"{scratch}/db_orders.parquet")
    assert jobs.fact_orders(spark, scratch).count() == 15


def test_accented_ligatures_fold_and_odd_dates_are_rejected(spark):
    names = spark.createDataFrame([("\u01ff\u01fd\u01e3 \u01fe\u01fc\u01e2",)], "n string")
    assert names.select(match_key("n")).first()[0] == "oaeae oaeae"
    cells = spark.createDataFrame([("2006-01-02\n",), ("2006-01-02 10:20:60",), ("2006-01-02 10:20:59",)], "c string")
    assert [r[0] is None for r in cells.select(parse_workbook_datetime(F.col("c"))).collect()] == [True, True, False]
