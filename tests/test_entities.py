"""Entity clusters against a plain union-find, and estimates against exact values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.components import component_labels, connected_components
from ordermart.plans import entities
from ordermart.sources.tables import RAW_SCHEMAS


def _union_find(nodes: list[tuple], links: list[int]) -> dict:
    """Components by brute force: nodes are (id, attr values...)."""
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pos in links:
        first = {}
        for n in nodes:
            value = n[pos]
            if value is None:
                continue
            if value in first:
                a, b = find(first[value]), find(n[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[value] = n[0]
    return {n[0]: find(n[0]) for n in nodes}


def test_components_follow_links_transitively(spark):
    # A chain 1-2 (id), 2-3 (name), 3-4 (id), 4-5 (name); 6 alone; 7-8 by name.
    rows = [(1, "a", None), (2, "a", "x"), (3, "b", "x"), (4, "b", "y"), (5, None, "y"),
            (6, "c", None), (7, None, "z"), (8, "d", "z")]
    df = spark.createDataFrame(rows, "node_id long, id_link string, name_link string")
    got = {r.node_id: r.component for r in connected_components(df, "node_id", ["id_link", "name_link"]).collect()}
    assert got == _union_find(rows, [1, 2])
    assert got[5] == 1 and got[6] == 6 and got[8] == 7


def test_long_chain_converges(spark):
    n = 64
    rows = [(i, f"i{i // 2}", f"n{(i + 1) // 2}") for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "node_id long, id_link string, name_link string")
    got = {r.node_id: r.component for r in connected_components(df, "node_id", ["id_link", "name_link"]).collect()}
    assert got == _union_find(rows, [1, 2])


def test_long_chains_in_any_order_are_one_component(spark):
    n = 4096
    for order in (range(n), [x for i in range(n // 2) for x in (i, n - 1 - i)]):
        order = list(order)
        links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
        got = component_labels(links, "a", "b")
        assert got.count() == n and [r[0] for r in got.select("component").distinct().collect()] == [0]


def test_customer_clusters_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    db = spark.read.parquet(f"{root}/db_customers.parquet")
    wb = spark.read.parquet(f"{root}/wb_customers.parquet")
    nodes = entities.customer_nodes(db, wb).collect()
    plain = [(n.node_id, n.id_link, n.name_link) for n in nodes]
    expected_root = _union_find(plain, [1, 2])
    by_id = {n.node_id: (n.source, n.load_seq) for n in nodes}
    size = {}
    for r in expected_root.values():
        size[r] = size.get(r, 0) + 1
    got = {(r.source, r.load_seq): (r.cluster_source, r.cluster_load_seq, r.cluster_size)
           for r in entities.customer_entity_clusters(db, wb).collect()}
    assert len(got) == len(plain)
    for node_id, r in expected_root.items():
        assert got[by_id[node_id]] == (*by_id[r], size[r])


def test_clusters_on_empty_input(spark):
    empty_db = spark.createDataFrame([], RAW_SCHEMAS["db_customers"])
    empty_wb = spark.createDataFrame([], RAW_SCHEMAS["wb_customers"])
    assert entities.customer_entity_clusters(empty_db, empty_wb).count() == 0


def test_active_customers_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fact = jobs.fact_orders(spark, root)
    exact = {
        r.period: (r.orders, r.exact)
        for r in fact.where(F.col("orderdate").isNotNull())
        .groupBy(F.date_format("orderdate", "yyyy-MM").alias("period"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_key").alias("exact"))
        .collect()
    }
    got = jobs.approx_active_customers_by_month(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, distinct = exact[r.period]
        assert r.orders == orders
        assert abs(r.active_customers - distinct) <= 0.05 * distinct


def test_lead_time_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = jobs.built_warehouse(spark, root)
    leads = (
        wh.fact_orders.where(F.col("orderdate").isNotNull() & F.col("shippeddate").isNotNull())
        .join(wh.dim_customers.select("customer_key", "country"), "customer_key")
        .where(F.col("country").isNotNull())
        .select("country", F.datediff(F.to_date("shippeddate"), F.to_date("orderdate")).alias("d"))
        .collect()
    )
    per_country: dict[str, list[int]] = {}
    for r in leads:
        per_country.setdefault(r.country, []).append(r.d)
    got = jobs.approx_lead_time_quantiles(spark, root).collect()
    assert {r.country for r in got} == set(per_country)
    for r in got:
        values = sorted(per_country[r.country])
        n = len(values)
        assert r.orders == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
