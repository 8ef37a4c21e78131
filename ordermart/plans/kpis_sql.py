"""Independent SQL statements (DuckDB dialect) of the delivery KPIs."""

from __future__ import annotations

from ordermart.functions.sql_text import concat_filled_sql, percent_sql
from ordermart.plans.warehouse_sql import with_warehouse

_MEASURES = """CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(f.delivered) AS BIGINT) AS delivered,
       CAST(count(*) - sum(f.delivered) AS BIGINT) AS not_delivered"""

KPI_GLOBAL_SQL = with_warehouse(f"""
SELECT total_orders, delivered, not_delivered, {percent_sql('delivered', 'total_orders')} AS delivered_rate
FROM (SELECT CAST(count(*) AS BIGINT) AS total_orders,
             CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
             CAST(count(*) - coalesce(sum(delivered), 0) AS BIGINT) AS not_delivered
      FROM fact)
""")

_BY_COUNTRY = f"""
SELECT c.country, {_MEASURES}
FROM fact f LEFT JOIN dim_c c ON f.customer_key = c.customer_key
WHERE c.country IS NOT NULL
GROUP BY c.country
"""
_BY_EMPLOYEE = f"""
SELECT {concat_filled_sql('e.firstname', 'e.lastname')} AS employee_name, {_MEASURES}
FROM fact f LEFT JOIN dim_e e ON f.employee_key = e.employee_key
GROUP BY 1
"""
KPI_BY_COUNTRY_SQL = with_warehouse(_BY_COUNTRY)
KPI_BY_EMPLOYEE_SQL = with_warehouse(_BY_EMPLOYEE)

KPI_BY_MONTH_SQL = with_warehouse(f"""
SELECT strftime(f.orderdate, '%Y-%m') AS period, {_MEASURES}
FROM fact f WHERE f.orderdate IS NOT NULL
GROUP BY 1
""")

KPI_BY_COUNTRY_MONTH_SQL = with_warehouse(f"""
SELECT c.country, strftime(f.orderdate, '%Y-%m') AS period, {_MEASURES}
FROM fact f LEFT JOIN dim_c c ON f.customer_key = c.customer_key
WHERE c.country IS NOT NULL AND f.orderdate IS NOT NULL
GROUP BY 1, 2
""")


def _top(summary_select: str, key: str) -> str:
    return with_warehouse(
        f"SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, {key}) AS INTEGER) AS rank, {key}, "
        f"total_orders, delivered, not_delivered FROM summary ORDER BY total_orders DESC, {key} LIMIT 20",
        extra_ctes=f"summary AS ({summary_select})",
    )


TOP_COUNTRIES_SQL = _top(_BY_COUNTRY, "country")
TOP_EMPLOYEES_SQL = _top(_BY_EMPLOYEE, "employee_name")

FREIGHT_BY_COUNTRY_MONTH_SQL = with_warehouse("""
SELECT c.country, strftime(f.orderdate, '%Y-%m') AS period, CAST(count(*) AS BIGINT) AS orders,
       sum(f.freight) AS total_freight, sum(f.freight) / count(*) AS avg_freight
FROM fact f JOIN dim_c c ON f.customer_key = c.customer_key
WHERE c.country IS NOT NULL AND f.orderdate IS NOT NULL
GROUP BY 1, 2
""")

SUMMARY_ROWS_SELECT = f"""
SELECT 'orders_by_country' AS summary, country AS group_key, total_orders, delivered, not_delivered
FROM ({_BY_COUNTRY})
UNION ALL
SELECT 'orders_by_employee', employee_name, total_orders, delivered, not_delivered FROM ({_BY_EMPLOYEE})
UNION ALL
SELECT 'orders_by_month', period, total_orders, delivered, not_delivered
FROM (SELECT strftime(f.orderdate, '%Y-%m') AS period, {_MEASURES} FROM fact f
      WHERE f.orderdate IS NOT NULL GROUP BY 1)
"""
PUBLISH_KPIS_SQL = with_warehouse(SUMMARY_ROWS_SELECT)

ON_TIME_BY_SHIPPER_SQL = """
SELECT CAST(shipvia AS INTEGER) AS shipvia, strftime(requireddate, '%Y-%m') AS due_month, count(*) AS total_orders,
       count(*) FILTER (WHERE CAST(shippeddate AS DATE) <= CAST(requireddate AS DATE)) AS on_time,
       count(*) FILTER (WHERE CAST(shippeddate AS DATE) > CAST(requireddate AS DATE)) AS late,
       count(*) FILTER (WHERE shippeddate IS NULL) AS not_shipped
FROM db_orders WHERE requireddate IS NOT NULL GROUP BY ALL
"""

# Every team is followed person by person.
MANAGER_ROLLUP_SQL = """
WITH RECURSIVE people AS (
  SELECT DISTINCT ON (employeeid) employeeid, reportsto FROM db_employees ORDER BY employeeid, load_seq DESC
),
team(manager, member) AS (
  SELECT employeeid, employeeid FROM people
  UNION
  SELECT t.manager, p.employeeid FROM team t JOIN people p ON p.reportsto = t.member
),
orders AS (SELECT employeeid, count(*) AS n, count(shippeddate) AS d FROM db_orders GROUP BY employeeid)
SELECT manager AS employeeid, count(*) AS team_size, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS delivered, CAST(coalesce(sum(n - d), 0) AS BIGINT) AS not_delivered
FROM team LEFT JOIN orders o ON o.employeeid = team.member GROUP BY manager
"""
