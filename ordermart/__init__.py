"""ordermart: an order warehouse built from database and workbook sources on Spark.

``ordermart.jobs`` holds the runnable jobs, each taking a Spark session and
the folder of raw tables. The building blocks live in ``functions`` (column
expressions), ``operators`` (lookups, numbering, deduplication, components),
``sources`` (landing, CSV, JDBC, workbooks), ``plans`` (warehouse, KPIs,
reporting, audits) and ``streaming`` (order streams).
"""
