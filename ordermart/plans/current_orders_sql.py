"""Independent SQL statement (DuckDB dialect) of the current orders.

Customer keys follow the year a name first arrives in, then the name.
"""

from ordermart.plans.warehouse_sql import ORDER_PARTY_NAMES_SQL

INCREMENTAL_ORDERS_SQL = f"""
WITH named AS (
  SELECT DISTINCT o.*, coalesce(n.company_norm, '') AS company_norm
  FROM db_orders o JOIN ({ORDER_PARTY_NAMES_SQL}) n USING (load_seq)
),
keys AS (
  SELECT company_norm, row_number() OVER (ORDER BY min(year(loaded_at)), company_norm) AS customer_key
  FROM named GROUP BY company_norm
),
standing AS (SELECT DISTINCT ON (orderid) * FROM named ORDER BY orderid, loaded_at DESC, load_seq DESC)
SELECT orderid, customerid, company_norm, customer_key, employeeid, orderdate, shippeddate,
       CASE WHEN shippeddate IS NULL THEN 0 ELSE 1 END AS delivered, freight, loaded_at
FROM standing JOIN keys USING (company_norm)
"""
