"""Customer records, late-shipment risks and the dashboard's tables; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.behaviour import late_shipment_risk
from ordermart.plans.entities import golden_customers
from ordermart.session import superseded_runs


def test_records_take_the_first_value_of_each_column(spark):
    columns = "customerid string, companyname string, company_norm string, region string, city string, country string, phone string, fax string, " \
              "source string, source_rank int, load_seq long"
    rows = [("A", "Oak", "oak", None, "Turku", None, None, None, "sql", 0, 2), ("A", "Oak Ltd", "oak ltd", None, "Porto", "Portugal", None, None, "sql", 0, 5),
            ("1", "OAK", "oak", "North", "Oslo", "Norway", "12", None, "excel", 1, 1), ("1", "OAK", "oak", "North", "Oslo", "Norway", "12", None, "excel", 1, 1),
            ("2", None, "", None, None, None, None, "7", "excel", 1, 9)]
    clusters = [("sql", 2, "sql", 2, 3), ("sql", 5, "sql", 2, 3), ("excel", 1, "sql", 2, 3), ("excel", 9, "excel", 9, 1)]
    fact = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 1), (None, 1)], "customer_key long, delivered int")
    dim = spark.createDataFrame([(1, "oak"), (2, "oak ltd"), (3, "")], "customer_key long, company_norm string")
    got = golden_customers(spark.createDataFrame(rows, columns), spark.createDataFrame(
        clusters, "source string, load_seq long, cluster_source string, cluster_load_seq long, cluster_size long"), fact, dim)
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("excel", 9, 1, None, None, None, None, None, "7", 0, 0), ("sql", 2, 3, "Oak", "North", "Turku", "Portugal", "12", None, 3, 2)]


def test_risks_beat_the_share_by_days_and_ignore_the_future(spark, data_dir):
    orders = spark.read.parquet(os.path.join(data_dir, "sf0.01", "db_orders.parquet"))
    found = late_shipment_risk(orders).toPandas()
    last = orders.agg(F.max(F.year("orderdate"))).first()[0]
    scored = orders.where((F.year("orderdate") == last) & F.col("requireddate").isNotNull()).select("load_seq").distinct()
    assert len(found) == scored.count() and found["risk"].between(0, 1).all()

    plain = orders.dropDuplicates(["load_seq"]).where("orderdate is not null and requireddate is not null").selectExpr(
        "load_seq", "year(orderdate) year", "datediff(requireddate, orderdate) days", "int(to_date(shippeddate) > to_date(requireddate)) late").toPandas()
    past = plain[(plain["year"] < last) & plain["late"].notna()]
    share = plain["days"].map(past.groupby("days")["late"].mean()).fillna(past["late"].mean())
    both = found.merge(plain.assign(share=share)[["load_seq", "share"]], on="load_seq").dropna(subset="late")
    error = lambda c: ((both[c] - both["late"]) ** 2).mean()
    assert error("risk") <= 1.02 * error("share")

    changed = orders.withColumn("shippeddate", F.when(F.year("orderdate") < last, F.col("shippeddate")))
    again = late_shipment_risk(changed).toPandas().set_index("load_seq")["risk"]
    assert (again - found.set_index("load_seq")["risk"]).abs().max() < 1e-12
    assert late_shipment_risk(orders.where(F.year("orderdate") == last)).count() == 0


def test_dashboard_tables_belong_together(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("ordermart.output.root", str(tmp_path))
    try:
        rows = jobs.publish_dashboard(spark, root).collect()
        total = jobs.kpi_global(spark, root).first().total_orders
        for figure in ("status_share", "status_counts", "region_share"):
            assert sum(r.orders for r in rows if r.figure == figure) == total
        assert {r.figure for r in rows} == set(jobs.FIGURES) and all(r.series is None for r in rows if r.figure != "region_employee_counts")
        assert superseded_runs(spark, root, dt.timedelta(0)) == []
        jobs.publish_dashboard(spark, root)
        assert len(superseded_runs(spark, root, dt.timedelta(0))) == 1
        assert superseded_runs(spark, root, dt.timedelta(hours=1)) == []
    finally:
        spark.conf.unset("ordermart.output.root")
