"""Independent SQL statements (DuckDB dialect) of the data-quality views."""

from __future__ import annotations

from ordermart.functions.sql_text import concat_filled_sql, is_number_text_sql, workbook_datetime_sql
from ordermart.plans.warehouse_sql import with_warehouse

CUSTOMER_DUPLICATE_GROUPS_SQL = with_warehouse("""
SELECT g.company_norm, d.customer_key, g.sql_rows, g.excel_rows, g.distinct_names,
       d.source AS winner_source, d.customerid AS winner_customerid
FROM (SELECT company_norm,
             CAST(count(*) FILTER (WHERE source = 'sql') AS BIGINT) AS sql_rows,
             CAST(count(*) FILTER (WHERE source = 'excel') AS BIGINT) AS excel_rows,
             CAST(count(DISTINCT companyname) + max(CASE WHEN companyname IS NULL THEN 1 ELSE 0 END) AS BIGINT)
               AS distinct_names
      FROM cust_cand GROUP BY company_norm HAVING count(*) >= 2) g
LEFT JOIN dim_c d ON d.company_norm = g.company_norm
""")

EMPLOYEE_DUPLICATE_GROUPS_SQL = with_warehouse("""
SELECT g.emp_norm, d.employee_key, g.sql_rows, g.excel_rows, g.distinct_ids,
       d.source AS winner_source, d.employeeid AS winner_employeeid
FROM (SELECT emp_norm,
             CAST(count(*) FILTER (WHERE source = 'sql') AS BIGINT) AS sql_rows,
             CAST(count(*) FILTER (WHERE source = 'excel') AS BIGINT) AS excel_rows,
             CAST(count(DISTINCT employeeid) + max(CASE WHEN employeeid IS NULL THEN 1 ELSE 0 END) AS BIGINT)
               AS distinct_ids
      FROM emp_cand GROUP BY emp_norm HAVING count(*) >= 2) g
LEFT JOIN dim_e d ON d.emp_norm = g.emp_norm
""")

ORDERS_MISSING_KEYS_SQL = with_warehouse("""
SELECT fact_key, source, orderid, company_norm, employee_norm,
       CASE WHEN customer_key IS NULL AND employee_key IS NULL THEN 'both'
            WHEN customer_key IS NULL THEN 'customer' ELSE 'employee' END AS missing
FROM fact WHERE customer_key IS NULL OR employee_key IS NULL
""")

ID_FALLBACK_AUDIT_SQL = with_warehouse(f"""
SELECT x.fact_key, 'customer' AS party, x.src_customerid AS id_value, x.customer_key AS resolved_key,
       c.source AS matched_source, c.companyname AS matched_name
FROM fact_x x JOIN dim_c c ON c.customer_key = x.customer_key
WHERE x.customer_via = 'id'
UNION ALL
SELECT x.fact_key, 'employee', x.src_employeeid, x.employee_key, e.source,
       {concat_filled_sql('e.firstname', 'e.lastname')}
FROM fact_x x JOIN dim_e e ON e.employee_key = x.employee_key
WHERE x.employee_via = 'id'
""")

SHIPMENTS_OUTSIDE_CALENDAR_SQL = with_warehouse("""
SELECT fact_key, source, orderid, orderdate, shippeddate,
       CASE WHEN CAST(shippeddate AS DATE) > (SELECT max(date) FROM dim_t) THEN 'after' ELSE 'before' END AS side
FROM fact WHERE shippeddate IS NOT NULL AND shippeddate_key IS NULL
""")


def _field(source: str, table: str, field: str, fails: str) -> str:
    return (
        f"SELECT '{source}' AS source, '{field}' AS field, CAST(count({field}) AS BIGINT) AS present, "
        f"CAST(count(*) FILTER (WHERE {fails}) AS BIGINT) AS failed, "
        f"CAST(count(*) FILTER (WHERE {field} IS NULL) AS BIGINT) AS missing FROM {table}"
    )


PARSE_FAILURES_BY_SOURCE_SQL = " UNION ALL ".join([
    _field("sql", "db_orders", "orderdate", "false"),
    _field("sql", "db_orders", "shippeddate", "false"),
    _field("sql", "db_orders", "freight", "isnan(freight)"),
    _field("excel", "wb_orders", "order_date",
           f"order_date IS NOT NULL AND {workbook_datetime_sql('order_date')} IS NULL"),
    _field("excel", "wb_orders", "shipped_date",
           f"shipped_date IS NOT NULL AND {workbook_datetime_sql('shipped_date')} IS NULL"),
    _field("excel", "wb_orders", "shipping_fee",
           f"shipping_fee IS NOT NULL AND NOT {is_number_text_sql('shipping_fee')}"),
])

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT strftime(orderdate, '%Y-%m') AS period, CAST(count(*) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(orderdate AS DATE), CAST(loaded_at AS DATE)) > 30)
            AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', CAST(orderdate AS DATE), CAST(loaded_at AS DATE))) AS BIGINT) AS max_days_late
FROM db_orders WHERE orderdate IS NOT NULL
GROUP BY 1
"""
