"""Hand-built raw tables that pin the warehouse rules one by one.

All names, IDs and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import jobs
from ordermart.plans import kpis
from ordermart.sources.tables import RAW_SCHEMAS

D = dt.datetime


def write_raw(spark, folder, tables: dict[str, list[dict]]):
    """Write each table as <folder>/<name>.parquet, unlisted columns null."""
    for name, rows in tables.items():
        schema = StructType.fromDDL(RAW_SCHEMAS[name])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def build(spark, tmp_path):
    """Write raw tables, build the warehouse into a fresh output folder, return it."""
    runs = []

    def _build(tables, **kwargs):
        runs.append(len(runs))
        raw = write_raw(spark, str(tmp_path / f"raw{len(runs)}"), tables)
        out = str(tmp_path / f"out{len(runs)}")
        spark.conf.set("ordermart.output.root", out)
        try:
            return jobs.write_warehouse(spark, raw, out, **kwargs), raw
        finally:
            spark.conf.unset("ordermart.output.root")
    return _build


def cust(seq, cid, name, **kw):
    return {"customerid": cid, "companyname": name, "load_seq": seq, **kw}


def order(seq, oid, cid=None, eid=None, day=D(2006, 1, 2), shipped=D(2006, 1, 5), freight=1.0):
    return {"orderid": oid, "customerid": cid, "employeeid": eid, "orderdate": day, "shippeddate": shipped,
            "freight": freight, "loaded_at": D(2006, 1, 6), "load_seq": seq}


def emp(seq, eid, first, last):
    return {"employeeid": eid, "firstname": first, "lastname": last, "load_seq": seq}


def test_nameless_customers_merge_and_unknown_ids_match_them(build):
    wh, _ = build({
        "db_customers": [cust(0, "AAAAA", None), cust(1, "BBBBB", None), cust(2, "CCCCC", "Named Co")],
        "db_orders": [order(0, 1, cid="ZZZZZ"), order(1, 2, cid="CCCCC")],
    })
    dim = {r.company_norm: r for r in wh.dim_customers.collect()}
    assert set(dim) == {"", "named co"}
    assert dim[""].customerid == "AAAAA"
    fact = {r.orderid: r.customer_key for r in wh.fact_orders.collect()}
    assert fact["1"] == dim[""].customer_key and fact["2"] == dim["named co"].customer_key


def test_database_row_wins_whole_then_input_order(build):
    wh, _ = build({
        "db_customers": [cust(5, "LATER", "Same Name", city="Late City"),
                         cust(2, "FIRST", "SAME-NAME", city=None, region="R1")],
        "wb_customers": [{"id": "1", "company": "same_name", "city": "Workbook City", "workbook": "w/C.xlsx",
                          "load_seq": 0}],
    })
    rows = wh.dim_customers.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customerid, r.companyname, r.city, r.region, r.source) == ("FIRST", "SAME-NAME", None, "R1", "sql")


def test_repeated_id_takes_last_name_without_duplicating_orders(build):
    wh, raw = build({
        "db_customers": [cust(1, "DUPID", "Alpha"), cust(7, "DUPID", "Beta")],
        "db_orders": [order(0, 10, cid="DUPID"), order(1, 11, cid="DUPID")],
    })
    fact = wh.fact_orders.collect()
    assert len(fact) == 2 and {r.company_norm for r in fact} == {"beta"}


def test_id_fallback_matches_workbook_employee_and_can_be_switched_off(build, spark):
    tables = {
        "db_employees": [emp(0, 1, "Dana", "Db")],
        "wb_employees": [{"id": "77", "first_name": "Wanda", "last_name": "Work", "workbook": "w/E.xlsx",
                          "load_seq": 0}],
        "db_orders": [order(0, 1, eid=77), order(1, 2, eid=1)],
    }
    wh, _ = build(tables)
    keys = {r.orderid: r.employee_key for r in wh.fact_orders.collect()}
    dim = {r.emp_norm: r.employee_key for r in wh.dim_employees.collect()}
    assert keys == {"1": dim["wanda work"], "2": dim["dana db"]}
    wh_off, _ = build(tables, id_fallback=False)
    keys_off = {r.orderid: r.employee_key for r in wh_off.fact_orders.collect()}
    assert keys_off["1"] is None and keys_off["2"] is not None


def test_late_shipment_is_delivered_without_ship_day_key(build):
    wh, _ = build({"db_orders": [order(0, 1, day=D(2006, 1, 2), shipped=D(2006, 3, 1)),
                                 order(1, 2, day=D(2006, 1, 10), shipped=None)]})
    rows = {r.orderid: r for r in wh.fact_orders.collect()}
    assert rows["1"].delivered == 1 and rows["1"].shippeddate_key is None
    assert rows["1"].orderdate_key == 20060102
    assert rows["2"].delivered == 0
    cal = wh.dim_temps.agg(F.min("date"), F.max("date"), F.count(F.lit(1))).first()
    assert (cal[0], cal[1], cal[2]) == (dt.date(2006, 1, 2), dt.date(2006, 1, 10), 9)


def test_calendar_from_workbook_only_then_fallback_window(build):
    wh, _ = build({"wb_orders": [{"order_id": "1001", "order_date": "3/4/2007", "workbook": "w/O.xlsx",
                                  "load_seq": 0},
                                 {"order_id": "1002", "order_date": "2007-03-09 10:00:00",
                                  "workbook": "w/O.xlsx", "load_seq": 1}]})
    cal = wh.dim_temps.agg(F.min("date"), F.max("date")).first()
    assert (cal[0], cal[1]) == (dt.date(2007, 3, 4), dt.date(2007, 3, 9))
    as_of = dt.date(2020, 6, 30)
    wh2, _ = build({"wb_orders": [{"order_id": "1", "order_date": "TBD", "workbook": "w/O.xlsx", "load_seq": 0}]},
                   as_of=as_of)
    cal2 = wh2.dim_temps.agg(F.min("date"), F.max("date"), F.count(F.lit(1))).first()
    assert (cal2[0], cal2[1], cal2[2]) == (as_of - dt.timedelta(days=365), as_of, 366)


def test_unmatched_order_counts_globally_only(build):
    wh, _ = build({
        "db_customers": [cust(0, "AAAAA", "Acme", country="Norway")],
        "db_employees": [emp(0, 1, "Dana", "Db")],
        "db_orders": [order(0, 1, cid="AAAAA", eid=1), order(1, 2, day=None, shipped=None)],
    })
    fact = wh.fact_orders
    assert kpis.kpi_global(fact).first().total_orders == 2
    assert {r.country: r.total_orders for r in kpis.kpi_by_country(fact, wh.dim_customers).collect()} == {"Norway": 1}
    assert {r.period: r.total_orders for r in kpis.kpi_by_month(fact).collect()} == {"2006-01": 1}
    by_emp = {r.employee_name: r.total_orders for r in kpis.kpi_by_employee(fact, wh.dim_employees).collect()}
    assert by_emp == {"Dana Db": 1, " ": 1}


def test_bad_workbook_values(build):
    fees = ["NaN", "1,5", "5d", "1e2", " 7.50 ", None]
    wh, _ = build({"wb_orders": [
        {"order_id": str(i), "order_date": "2020-02-01", "shipped_date": "2020-02-30", "shipping_fee": f,
         "workbook": "w/O.xlsx", "load_seq": i} for i, f in enumerate(fees)]})
    rows = sorted(wh.fact_orders.collect(), key=lambda r: r.fact_key)
    assert [r.freight for r in rows] == [0.0, 0.0, 0.0, 100.0, 7.5, 0.0]
    assert all(r.shippeddate is None and r.delivered == 0 for r in rows)


def test_rates_round_half_even_and_empty_fact(build, spark):
    wh, _ = build({"db_orders": [order(i, i, shipped=D(2006, 1, 5) if i == 0 else None) for i in range(32)]})
    assert kpis.kpi_global(wh.fact_orders).first().delivered_rate == 3.12
    wh_empty, _ = build({"db_customers": [cust(0, "AAAAA", "Acme")]})
    row = kpis.kpi_global(wh_empty.fact_orders).first()
    assert tuple(row) == (0, 0, 0, 0.0)
    assert jobs.write_summaries(wh_empty, str(wh_empty.root) + "/summaries") is None


def test_top_countries_break_ties_by_name(build):
    customers = [cust(i, f"C{i:04d}", f"Company {i}", country=f"Country {i:02d}") for i in range(21)]
    orders = [order(i, i, cid=f"C{i:04d}") for i in range(21)]
    wh, _ = build({"db_customers": customers, "db_orders": orders})
    top = kpis.top_by_orders(kpis.kpi_by_country(wh.fact_orders, wh.dim_customers), "country").collect()
    assert [r.country for r in top] == [f"Country {i:02d}" for i in range(20)]
    assert [r.rank for r in top] == list(range(1, 21))


def test_null_ids_never_match(build):
    wh, _ = build({
        "wb_customers": [{"id": None, "company": "Idless", "workbook": "w/C.xlsx", "load_seq": 0}],
        "db_customers": [cust(0, "AAAAA", "Acme")],
        "db_orders": [order(0, 1, cid=None)],
    })
    row = wh.fact_orders.first()
    assert row.customer_key is None and row.company_norm == ""


def test_new_first_name_shifts_keys_not_kpis(build):
    base = {"db_customers": [cust(0, "BBBBB", "Beta", country="X"), cust(1, "CCCCC", "Gamma", country="Y")],
            "db_orders": [order(0, 1, cid="BBBBB"), order(1, 2, cid="CCCCC")]}
    wh, _ = build(base)
    before = {r.company_norm: r.customer_key for r in wh.dim_customers.collect()}
    kpi_before = sorted(tuple(r) for r in kpis.kpi_by_country(wh.fact_orders, wh.dim_customers).collect())
    grown = dict(base, db_customers=base["db_customers"] + [cust(2, "AAAAA", "Aardvark", country="Z")])
    wh2, _ = build(grown)
    after = {r.company_norm: r.customer_key for r in wh2.dim_customers.collect()}
    assert after == {"aardvark": 1, "beta": before["beta"] + 1, "gamma": before["gamma"] + 1}
    assert sorted(tuple(r) for r in kpis.kpi_by_country(wh2.fact_orders, wh2.dim_customers).collect()) == kpi_before


def test_copies_keep_consecutive_keys_and_are_never_dropped(build, spark, monkeypatch):
    from ordermart.plans import warehouse

    monkeypatch.setattr(warehouse, "COPIES_PER_CHUNK", 3)
    rows = [order(0, 1)] + [order(1, 2)] * 8 + [order(2, 3)]
    wh, _ = build({"db_orders": rows, "wb_orders": [
        {"order_id": "1001", "order_date": "2006-01-03", "workbook": "w/O.xlsx", "load_seq": 0}] * 2})
    fact = sorted(wh.fact_orders.collect(), key=lambda r: r.fact_key)
    assert [r.fact_key for r in fact] == list(range(1, 13))
    assert [r.orderid for r in fact] == ["1"] + ["2"] * 8 + ["3"] + ["1001"] * 2
    assert [r.source for r in fact][-2:] == ["excel", "excel"]


def test_missing_sources_are_empty_tables(build):
    wh, _ = build({"db_orders": [order(0, 1)]})
    assert wh.fact_orders.count() == 1
    assert wh.dim_customers.count() == 0 and wh.dim_employees.count() == 0


def test_build_leaves_no_scratch_tables(build, spark):
    from ordermart.session import checkpoint_dir

    folder = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    build({"db_orders": [order(0, 1), order(1, 2), order(1, 2)],
           "db_customers": [cust(0, "AAAAA", "Acme")]})
    after = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert not {p for p in after - before if p.startswith(("numbering-", "fact-rows-", "lookup-"))}


def test_few_copies_among_many_orders_get_keys_of_their_own(build):
    rows = [order(i, i) for i in range(400) for _ in range(1 + (i % 50 == 0))]
    wh, _ = build({"db_orders": rows[::-1]})
    fact = sorted(wh.fact_orders.collect(), key=lambda r: r.fact_key)
    assert [r.fact_key for r in fact] == list(range(1, len(rows) + 1))
    assert [r.orderid for r in fact] == [str(r["orderid"]) for r in rows]
