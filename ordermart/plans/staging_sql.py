"""Independent SQL statements (DuckDB dialect) of staging and consolidation."""

from __future__ import annotations

from ordermart.functions.sql_text import light_key_sql, staging_key_sql, workbook_datetime_sql

STAGE_CUSTOMERS_SQL = f"""
SELECT id AS customer_source_id, company AS companyname, (first_name || ' ' || last_name) AS contactname,
       address, city, state_province AS region, zip_postal_code AS postalcode, country_region AS country,
       business_phone AS phone, fax_number AS fax, {staging_key_sql('company')} AS company_norm
FROM wb_customers
"""

STAGE_EMPLOYEES_SQL = f"""
SELECT id AS employee_source_id, first_name AS firstname, last_name AS lastname, job_title AS title,
       address, city, state_province AS region, zip_postal_code AS postalcode, country_region AS country,
       notes, {staging_key_sql("(first_name || ' ' || last_name)")} AS emp_norm
FROM wb_employees
"""

STAGE_ORDERS_SQL = f"""
SELECT order_id AS order_source_id, {staging_key_sql('customer')} AS customer_norm,
       {staging_key_sql('employee')} AS employee_norm,
       {workbook_datetime_sql('order_date')} AS orderdate, {workbook_datetime_sql('shipped_date')} AS shippeddate,
       ship_country_region AS shipcountry,
       CAST(CASE WHEN {workbook_datetime_sql('shipped_date')} IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS delivered
FROM wb_orders
"""

CONSOLIDATE_CUSTOMERS_SQL = f"""
SELECT customerid, companyname, contactname, contacttitle, address, city, region, postalcode, country,
       phone, fax, load_seq, {light_key_sql('companyname')} AS company_norm, 'sql' AS source,
       CAST(NULL AS VARCHAR) AS customer_source_id
FROM db_customers
UNION ALL
SELECT NULL, companyname, contactname, NULL, address, city, region, postalcode, country, phone, fax,
       NULL, company_norm, 'excel', customer_source_id
FROM ({STAGE_CUSTOMERS_SQL})
"""

CONSOLIDATE_EMPLOYEES_SQL = f"""
SELECT employeeid, lastname, firstname, title, hiredate, city, region, country, homephone, notes, reportsto,
       load_seq, {light_key_sql("(firstname || ' ' || lastname)")} AS emp_norm, 'sql' AS source,
       CAST(NULL AS VARCHAR) AS employee_source_id, CAST(NULL AS VARCHAR) AS address,
       CAST(NULL AS VARCHAR) AS postalcode
FROM db_employees
UNION ALL
SELECT NULL, lastname, firstname, title, NULL, city, region, country, NULL, notes, NULL, NULL, emp_norm,
       'excel', employee_source_id, address, postalcode
FROM ({STAGE_EMPLOYEES_SQL})
"""

CONSOLIDATE_ORDERS_SQL = f"""
SELECT orderid, customerid, employeeid, orderdate, requireddate, shippeddate, shipvia, freight, shipname,
       shipcity, shipcountry, loaded_at, load_seq,
       CAST(CASE WHEN shippeddate IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS delivered, 'sql' AS source,
       {light_key_sql('customerid')} AS customer_norm,
       {light_key_sql('CAST(employeeid AS VARCHAR)')} AS employee_norm,
       CAST(NULL AS VARCHAR) AS order_source_id
FROM db_orders
UNION ALL
SELECT NULL, NULL, NULL, orderdate, NULL, shippeddate, NULL, NULL, NULL, NULL, shipcountry, NULL, NULL,
       delivered, 'excel', customer_norm, employee_norm, order_source_id
FROM ({STAGE_ORDERS_SQL})
"""
