"""Independent SQL statements (DuckDB dialect) of the name-key views."""

from __future__ import annotations

from ordermart.functions.sql_text import concat_filled_sql, light_key_sql, match_key_sql, staging_key_sql

MK = match_key_sql

COMPANY_MATCH_KEYS_SQL = f"""
SELECT DISTINCT source, load_seq, name, {MK('name')} AS match_key,
       {staging_key_sql('name')} AS staging_key, {light_key_sql('name')} AS light_key
FROM (SELECT 'sql' AS source, load_seq, companyname AS name FROM db_customers
      UNION ALL
      SELECT 'excel' AS source, load_seq, company AS name FROM wb_customers)
"""

_STRICT = "(first || ' ' || last)"
EMPLOYEE_MATCH_KEYS_SQL = f"""
SELECT DISTINCT source, load_seq, {_STRICT} AS strict_name,
       {concat_filled_sql('first', 'last')} AS filled_name,
       {MK(concat_filled_sql('first', 'last'))} AS emp_norm,
       {staging_key_sql(_STRICT)} AS staging_norm,
       {light_key_sql(_STRICT)} AS light_norm
FROM (SELECT 'sql' AS source, load_seq, firstname AS first, lastname AS last FROM db_employees
      UNION ALL
      SELECT 'excel' AS source, load_seq, first_name AS first, last_name AS last FROM wb_employees)
"""
