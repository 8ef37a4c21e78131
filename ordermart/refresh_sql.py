"""Independent SQL statement (DuckDB dialect) of the full refresh: rows per output written."""

from ordermart.plans.kpis_sql import SUMMARY_ROWS_SELECT
from ordermart.plans.warehouse_sql import with_warehouse

RUN_FULL_REFRESH_SQL = with_warehouse("""
SELECT 'customers_norm' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM wb_customers
UNION ALL SELECT 'employees_norm', CAST(count(*) AS BIGINT) FROM wb_employees
UNION ALL SELECT 'orders_norm', CAST(count(*) AS BIGINT) FROM wb_orders
UNION ALL SELECT 'customers_all', CAST((SELECT count(*) FROM db_customers) + (SELECT count(*) FROM wb_customers)
                                       AS BIGINT)
UNION ALL SELECT 'employees_all', CAST((SELECT count(*) FROM db_employees) + (SELECT count(*) FROM wb_employees)
                                       AS BIGINT)
UNION ALL SELECT 'orders_all', CAST((SELECT count(*) FROM db_orders) + (SELECT count(*) FROM wb_orders) AS BIGINT)
UNION ALL SELECT 'dim_customers', CAST(count(*) AS BIGINT) FROM dim_c
UNION ALL SELECT 'dim_employees', CAST(count(*) AS BIGINT) FROM dim_e
UNION ALL SELECT 'dim_temps', CAST(count(*) AS BIGINT) FROM dim_t
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT summary, CAST(count(*) AS BIGINT) FROM summaries GROUP BY summary
""", extra_ctes=f"summaries AS ({SUMMARY_ROWS_SELECT})")
