"""Independent SQL statements (DuckDB dialect) of retention, open orders, order states and customer records."""

from __future__ import annotations

from ordermart.functions.sql_text import percent_sql
from ordermart.plans.behaviour import ORDER_STATE
from ordermart.plans.warehouse_sql import with_warehouse

CUSTOMER_RETENTION_SQL = with_warehouse(f"""
SELECT c.cohort, c.months_since, s.cohort_size, c.active_customers, c.orders,
       {percent_sql('c.active_customers', 's.cohort_size')} AS retained_percent
FROM (SELECT strftime(g.first_order, '%Y-%m') AS cohort,
             CAST((year(f.orderdate) - year(g.first_order)) * 12 + month(f.orderdate) - month(g.first_order) AS INTEGER) AS months_since,
             CAST(count(DISTINCT f.customer_key) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS orders
      FROM fact f JOIN (SELECT customer_key, min(orderdate) AS first_order FROM fact GROUP BY customer_key) g
           ON f.customer_key = g.customer_key
      WHERE f.orderdate IS NOT NULL GROUP BY 1, 2) c
JOIN (SELECT strftime(first_order, '%Y-%m') AS cohort, CAST(count(*) AS BIGINT) AS cohort_size
      FROM (SELECT customer_key, min(orderdate) AS first_order FROM fact
            WHERE customer_key IS NOT NULL AND orderdate IS NOT NULL GROUP BY customer_key) GROUP BY 1) s
     ON c.cohort = s.cohort
""")

OPEN_ORDERS_BY_DAY_SQL = with_warehouse("""
SELECT d.date, n.country,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.opened = d.date), 0) AS BIGINT) AS placed,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.closed = d.date), 0) AS BIGINT) AS closed,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.opened <= d.date AND (n.closed IS NULL OR n.closed > d.date)), 0) AS BIGINT) AS open_orders
FROM dim_t d CROSS JOIN (
  SELECT c.country, CAST(f.orderdate AS DATE) AS opened,
         CASE WHEN f.shippeddate IS NOT NULL THEN greatest(CAST(f.shippeddate AS DATE), CAST(f.orderdate AS DATE)) END AS closed,
         count(*) AS n
  FROM fact f LEFT JOIN dim_c c ON f.customer_key = c.customer_key
  WHERE f.orderdate IS NOT NULL GROUP BY 1, 2, 3) n
GROUP BY 1, 2
""")

_STATE = ", ".join(ORDER_STATE)
ORDER_HISTORY_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (orderid, loaded_at) * FROM db_orders ORDER BY orderid, loaded_at, load_seq DESC
), states AS (
  SELECT *, ROW({_STATE}) AS state FROM latest
), marked AS (
  SELECT *, lag(state) OVER w AS before, row_number() OVER w AS place FROM states WINDOW w AS (PARTITION BY orderid ORDER BY loaded_at)
)
SELECT orderid, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, {_STATE}
FROM marked WHERE place = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY orderid ORDER BY loaded_at)
"""
