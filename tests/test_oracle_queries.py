"""Every job with an SQL statement of its result matches DuckDB on the same tables.

Run over the smallest scale and over the odd tables (nulls, repeated rows and
repeated keys), once with broadcast lookups and once with shuffled joins
forced.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from ordermart import jobs, refresh_sql
from ordermart.plans import (
    audits_sql,
    behaviour_sql,
    current_orders_sql,
    entities_sql,
    kpis_sql,
    names_sql,
    reporting_sql,
    resolve_sql,
    staging_sql,
    warehouse_sql,
)

STATEMENTS = {}
for module in (warehouse_sql, kpis_sql, reporting_sql, audits_sql, staging_sql, names_sql, resolve_sql,
               refresh_sql, entities_sql, behaviour_sql, current_orders_sql):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            STATEMENTS[attr[: -len("_SQL")].lower()] = getattr(module, attr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, folder, con, name):
    assert_same(getattr(jobs, name)(spark, folder), con, STATEMENTS[name], name)


@pytest.mark.parametrize("name", ["fact_orders", "order_customer_keys", "star_view", "olap_cube"])
def test_shuffled_joins_match_sql(spark, data_dir, name, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("ordermart.output.root", str(tmp_path / "shuffled"))
    try:
        assert_same(getattr(jobs, name)(spark, folder), duck(folder), STATEMENTS[name], name)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("ordermart.output.root")
