"""Independent SQL statement (DuckDB dialect) of alias resolution over workbook customers.

Only the snake-case aliases exist in the workbook table, so each output takes
that column, or its constant when no alias exists.
"""

RESOLVE_COLUMNS_SQL = """
SELECT id AS customerid, company AS companyname, state_province AS region, business_phone AS phone,
       '' AS fax, '' AS country, CAST(load_seq AS BIGINT) AS load_seq
FROM wb_customers
"""
