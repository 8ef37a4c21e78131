"""Independent SQL statements (DuckDB dialect) of the conform and warehouse steps.

Each constant states what one step returns over the raw tables registered as
views under their own names. The test suite runs them in DuckDB and compares
the results with the Spark jobs.
"""

from __future__ import annotations

from ordermart.functions.sql_text import (
    amount_text_sql,
    clean_amount_sql,
    concat_filled_sql,
    date_key_sql,
    match_key_sql,
    workbook_datetime_sql,
)

MK = match_key_sql

CONFORM_CUSTOMERS_SQL_SQL = f"""
SELECT customerid, companyname, region, city, country, phone, fax,
       {MK('companyname')} AS company_norm, CAST(load_seq AS BIGINT) AS load_seq
FROM db_customers
"""

CONFORM_CUSTOMERS_EXCEL_SQL = f"""
SELECT id AS customerid, company AS companyname, state_province AS region, city,
       country_region AS country, business_phone AS phone, fax_number AS fax,
       {MK('company')} AS company_norm, CAST(load_seq AS BIGINT) AS load_seq
FROM wb_customers
"""

CONFORM_EMPLOYEES_SQL_SQL = f"""
SELECT CAST(employeeid AS VARCHAR) AS employeeid, firstname, lastname, title,
       {MK(concat_filled_sql('firstname', 'lastname'))} AS emp_norm, CAST(load_seq AS BIGINT) AS load_seq
FROM db_employees
"""

CONFORM_EMPLOYEES_EXCEL_SQL = f"""
SELECT id AS employeeid, first_name AS firstname, last_name AS lastname, job_title AS title,
       {MK(concat_filled_sql('first_name', 'last_name'))} AS emp_norm, CAST(load_seq AS BIGINT) AS load_seq
FROM wb_employees
"""

CONFORM_ORDERS_SQL_SQL = f"""
SELECT CAST(orderid AS VARCHAR) AS orderid, customerid, CAST(employeeid AS VARCHAR) AS employeeid,
       orderdate, shippeddate, {clean_amount_sql('freight')} AS freight, CAST(load_seq AS BIGINT) AS load_seq
FROM db_orders
"""

CONFORM_ORDERS_EXCEL_SQL = f"""
SELECT order_id AS orderid, customer AS customer_source, employee AS employee_source,
       {MK('customer')} AS customer_norm, {MK('employee')} AS employee_norm,
       {workbook_datetime_sql('order_date')} AS orderdate,
       {workbook_datetime_sql('shipped_date')} AS shippeddate,
       {amount_text_sql('shipping_fee')} AS freight, CAST(load_seq AS BIGINT) AS load_seq
FROM wb_orders
"""

_CUSTOMER_CANDIDATES = f"""
SELECT customerid, companyname, company_norm, region, city, country, phone, fax,
       'sql' AS source, CAST(0 AS INTEGER) AS source_rank, load_seq
FROM ({CONFORM_CUSTOMERS_SQL_SQL})
UNION ALL
SELECT customerid, companyname, company_norm, region, city, country, phone, fax,
       'excel' AS source, CAST(1 AS INTEGER) AS source_rank, load_seq
FROM ({CONFORM_CUSTOMERS_EXCEL_SQL})
"""

_EMPLOYEE_CANDIDATES = f"""
SELECT employeeid, firstname, lastname, title, emp_norm,
       'sql' AS source, CAST(0 AS INTEGER) AS source_rank, load_seq
FROM ({CONFORM_EMPLOYEES_SQL_SQL})
UNION ALL
SELECT employeeid, firstname, lastname, title, emp_norm,
       'excel' AS source, CAST(1 AS INTEGER) AS source_rank, load_seq
FROM ({CONFORM_EMPLOYEES_EXCEL_SQL})
"""

UNION_CUSTOMER_SOURCES_SQL = _CUSTOMER_CANDIDATES
UNION_EMPLOYEE_SOURCES_SQL = _EMPLOYEE_CANDIDATES

# Common table expressions of the whole warehouse, shared by every statement
# over the fact.
WAREHOUSE_CTES = f"""
cust_cand AS ({_CUSTOMER_CANDIDATES}),
emp_cand AS ({_EMPLOYEE_CANDIDATES}),
dim_c AS (
  SELECT CAST(row_number() OVER (ORDER BY company_norm) AS BIGINT) AS customer_key,
         customerid, companyname, company_norm, region, city, country, phone, fax, source
  FROM (SELECT *, row_number() OVER (PARTITION BY company_norm ORDER BY source_rank, load_seq) AS rn
        FROM cust_cand) WHERE rn = 1
),
dim_e AS (
  SELECT CAST(row_number() OVER (ORDER BY emp_norm) AS BIGINT) AS employee_key,
         employeeid, firstname, lastname, title, emp_norm, source
  FROM (SELECT *, row_number() OVER (PARTITION BY emp_norm ORDER BY source_rank, load_seq) AS rn
        FROM emp_cand) WHERE rn = 1
),
order_days AS (
  SELECT CAST(orderdate AS DATE) AS d FROM db_orders
  UNION ALL
  SELECT CAST({workbook_datetime_sql('order_date')} AS DATE) AS d FROM wb_orders
),
bounds AS (
  SELECT coalesce(min(d), current_date - 365) AS first_day, coalesce(max(d), current_date) AS last_day
  FROM order_days
),
dim_t AS (
  SELECT CAST(g AS DATE) AS date, {date_key_sql('g')} AS date_key, CAST(year(g) AS INTEGER) AS year,
         CAST(month(g) AS INTEGER) AS month, CAST(day(g) AS INTEGER) AS day, dayname(g) AS weekday
  FROM (SELECT unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS g FROM bounds)
),
last_cust AS (
  SELECT customerid, {MK('companyname')} AS company_norm
  FROM (SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY load_seq DESC) AS rn
        FROM db_customers WHERE customerid IS NOT NULL) WHERE rn = 1
),
last_emp AS (
  SELECT employeeid, {MK(concat_filled_sql('firstname', 'lastname'))} AS employee_norm
  FROM (SELECT *, row_number() OVER (PARTITION BY employeeid ORDER BY load_seq DESC) AS rn
        FROM db_employees WHERE employeeid IS NOT NULL) WHERE rn = 1
),
party_names AS (
  SELECT o.orderid, o.load_seq, o.customerid, o.employeeid,
         coalesce(c.company_norm, '') AS company_norm, coalesce(e.employee_norm, '') AS employee_norm
  FROM db_orders o
  LEFT JOIN last_cust c ON o.customerid = c.customerid
  LEFT JOIN last_emp e ON o.employeeid = e.employeeid
),
order_cand AS (
  SELECT CAST(o.orderid AS VARCHAR) AS orderid, 'sql' AS source, 0 AS source_rank, o.load_seq,
         o.orderdate, o.shippeddate, {clean_amount_sql('o.freight')} AS freight,
         coalesce(c.company_norm, '') AS company_norm, coalesce(e.employee_norm, '') AS employee_norm,
         o.customerid AS src_customerid, CAST(o.employeeid AS VARCHAR) AS src_employeeid
  FROM db_orders o
  LEFT JOIN last_cust c ON o.customerid = c.customerid
  LEFT JOIN last_emp e ON o.employeeid = e.employeeid
  UNION ALL
  SELECT order_id, 'excel', 1, load_seq,
         {workbook_datetime_sql('order_date')}, {workbook_datetime_sql('shipped_date')},
         {amount_text_sql('shipping_fee')},
         {MK('customer')}, {MK('employee')}, NULL, NULL
  FROM wb_orders
),
c_by_id AS (
  SELECT customerid, max(customer_key) AS k FROM dim_c WHERE customerid IS NOT NULL GROUP BY customerid
),
e_by_id AS (
  SELECT employeeid, max(employee_key) AS k FROM dim_e WHERE employeeid IS NOT NULL GROUP BY employeeid
),
keyed AS (
  SELECT o.*,
         dc.customer_key AS c_name,
         CASE WHEN dc.customer_key IS NULL AND o.source = 'sql' THEN ci.k END AS c_id,
         de.employee_key AS e_name,
         CASE WHEN de.employee_key IS NULL AND o.source = 'sql' THEN ei.k END AS e_id,
         t1.date_key AS orderdate_key, t2.date_key AS shippeddate_key
  FROM order_cand o
  LEFT JOIN dim_c dc ON dc.company_norm = o.company_norm
  LEFT JOIN c_by_id ci ON ci.customerid = o.src_customerid
  LEFT JOIN dim_e de ON de.emp_norm = o.employee_norm
  LEFT JOIN e_by_id ei ON ei.employeeid = o.src_employeeid
  LEFT JOIN dim_t t1 ON t1.date = CAST(o.orderdate AS DATE)
  LEFT JOIN dim_t t2 ON t2.date = CAST(o.shippeddate AS DATE)
),
fact_x AS (
  SELECT CAST(row_number() OVER (ORDER BY source_rank, load_seq) AS BIGINT) AS fact_key,
         orderid, source, orderdate, orderdate_key, shippeddate, shippeddate_key,
         CAST(coalesce(c_name, c_id) AS BIGINT) AS customer_key,
         CAST(coalesce(e_name, e_id) AS BIGINT) AS employee_key,
         CAST(CASE WHEN shippeddate IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS delivered,
         freight, company_norm, employee_norm,
         CASE WHEN c_name IS NOT NULL THEN 'name' WHEN c_id IS NOT NULL THEN 'id' END AS customer_via,
         CASE WHEN e_name IS NOT NULL THEN 'name' WHEN e_id IS NOT NULL THEN 'id' END AS employee_via,
         src_customerid, src_employeeid
  FROM keyed
),
fact AS (
  SELECT fact_key, orderid, source, orderdate, orderdate_key, shippeddate, shippeddate_key,
         customer_key, employee_key, delivered, freight, company_norm, employee_norm
  FROM fact_x
)
"""


def with_warehouse(select: str, extra_ctes: str = "") -> str:
    """A statement over the warehouse tables named dim_c, dim_e, dim_t and fact.

    ``extra_ctes`` are further ``name AS (...)`` definitions over those tables.
    """
    more = f", {extra_ctes}" if extra_ctes else ""
    return f"WITH {WAREHOUSE_CTES}{more} {select}"


DIM_CUSTOMERS_SQL = with_warehouse("SELECT * FROM dim_c")
DIM_EMPLOYEES_SQL = with_warehouse("SELECT * FROM dim_e")
DIM_TEMPS_SQL = with_warehouse("SELECT * FROM dim_t")
ORDER_DATE_BOUNDS_SQL = with_warehouse("SELECT first_day, last_day FROM bounds")
ORDER_PARTY_NAMES_SQL = with_warehouse("SELECT * FROM party_names")
FACT_ORDERS_SQL = with_warehouse("SELECT * FROM fact")
ORDER_CUSTOMER_KEYS_SQL = with_warehouse(
    "SELECT fact_key, source, company_norm, customer_key, customer_via AS via FROM fact_x"
)
ORDER_EMPLOYEE_KEYS_SQL = with_warehouse(
    "SELECT fact_key, source, employee_norm, employee_key, employee_via AS via FROM fact_x"
)
ORDER_DATE_KEYS_SQL = with_warehouse(
    "SELECT fact_key, orderdate, orderdate_key, shippeddate, shippeddate_key FROM fact"
)

BUILD_WAREHOUSE_SQL = with_warehouse("""
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_c
UNION ALL SELECT 'dim_employees', CAST(count(*) AS BIGINT) FROM dim_e
UNION ALL SELECT 'dim_temps', CAST(count(*) AS BIGINT) FROM dim_t
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact
""")
