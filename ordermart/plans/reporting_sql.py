"""Independent SQL statements (DuckDB dialect) of the reporting views."""

from __future__ import annotations

from ordermart.functions.sql_text import concat_strict_sql, percent_sql
from ordermart.plans.warehouse_sql import with_warehouse

_STAR = f"""star AS (
  SELECT f.*,
         {concat_strict_sql('c.customerid', ' - ', 'c.companyname')} AS customer_and_company,
         c.region, c.customerid,
         {concat_strict_sql('e.firstname', ' ', 'e.lastname')} AS employee_name,
         t.date, t.day, t.month, t.year,
         CASE WHEN f.delivered = 1 THEN 'Livré' ELSE 'Non livré' END AS status
  FROM fact f
  LEFT JOIN dim_c c ON f.customer_key = c.customer_key
  LEFT JOIN dim_e e ON f.employee_key = e.employee_key
  LEFT JOIN dim_t t ON f.orderdate_key = t.date_key
)"""


def _star(select: str) -> str:
    return with_warehouse(select, extra_ctes=_STAR)


STAR_VIEW_SQL = _star("SELECT * FROM star")
ORDERS_PER_DAY_SQL = _star(
    "SELECT date, CAST(count(*) AS BIGINT) AS orders FROM star WHERE date IS NOT NULL GROUP BY date"
)
ORDERS_PER_EMPLOYEE_SQL = _star(
    "SELECT employee_name, CAST(count(*) AS BIGINT) AS orders FROM star "
    "WHERE employee_name IS NOT NULL GROUP BY employee_name"
)
ORDERS_PER_CUSTOMER_SQL = _star(
    "SELECT customer_and_company, CAST(count(*) AS BIGINT) AS orders FROM star "
    "WHERE customer_and_company IS NOT NULL GROUP BY customer_and_company"
)
STATUS_COUNTS_SQL = _star("SELECT status, CAST(count(*) AS BIGINT) AS orders FROM star GROUP BY status")
STATUS_SHARE_SQL = _star(
    f"SELECT status, orders, {percent_sql('orders', 'total')} AS percent FROM "
    "(SELECT status, CAST(count(*) AS BIGINT) AS orders, sum(count(*)) OVER () AS total FROM star GROUP BY status)"
)
REGION_SHARE_SQL = _star(
    f"SELECT region, orders, {percent_sql('orders', 'total')} AS percent FROM "
    "(SELECT region, CAST(count(*) AS BIGINT) AS orders, sum(count(*)) OVER () AS total FROM star GROUP BY region)"
)
REGION_EMPLOYEE_COUNTS_SQL = _star(
    "SELECT region, employee_name, CAST(count(*) AS BIGINT) AS orders FROM star "
    "WHERE region IS NOT NULL AND employee_name IS NOT NULL GROUP BY region, employee_name"
)
CUBE_POINTS_SQL = _star(
    "SELECT fact_key, employee_name, customer_and_company, date, status, "
    "CASE WHEN status = 'Livré' THEN 'green' ELSE 'red' END AS colour, "
    "'Employé : ' || employee_name || '<br>Client : ' || customer_and_company || "
    "'<br>Date : ' || strftime(date, '%Y-%m-%d') || '<br>Statut : ' || status AS label FROM star"
)
OLAP_CUBE_SQL = _star(
    "SELECT employee_name, customer_and_company, date, "
    "CAST(grouping(employee_name, customer_and_company, date) AS INTEGER) AS grouping_level, "
    "CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(delivered) AS BIGINT) AS delivered, "
    "CAST(count(*) - sum(delivered) AS BIGINT) AS not_delivered "
    "FROM star GROUP BY CUBE (employee_name, customer_and_company, date)"
)
