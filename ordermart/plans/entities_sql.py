"""Independent SQL statement (DuckDB dialect) of the customer entity clusters.

A recursive query follows shared links from every node and keeps, per node,
the first node (by source priority, then load_seq) it can reach.
"""

from ordermart.functions.sql_text import match_key_sql

CUSTOMER_ENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT source, source_rank, load_seq, id_link, CASE WHEN name_key <> '' THEN name_key END AS name_link,
         row_number() OVER (ORDER BY source_rank, load_seq) AS node_id
  FROM (
    SELECT DISTINCT ON (load_seq) 'sql' AS source, 0 AS source_rank, load_seq, 'sql|' || customerid AS id_link,
           {match_key_sql('companyname')} AS name_key
    FROM db_customers
    UNION ALL
    SELECT DISTINCT ON (load_seq) 'excel', 1, load_seq,
           CASE WHEN id IS NOT NULL THEN 'excel|' || workbook || '|' || id END,
           {match_key_sql('company')}
    FROM wb_customers
  )
),
links AS (
  SELECT node_id, 'i:' || id_link AS g FROM nodes WHERE id_link IS NOT NULL
  UNION ALL
  SELECT node_id, 'n:' || name_link FROM nodes WHERE name_link IS NOT NULL
),
reach(node_id, other) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT l2.node_id, r.other FROM reach r JOIN links l1 ON l1.node_id = r.node_id JOIN links l2 ON l2.g = l1.g
),
label AS (SELECT node_id, min(other) AS head FROM reach GROUP BY node_id),
sized AS (SELECT head, count(*) AS cluster_size FROM label GROUP BY head)
SELECT n.source, CAST(n.load_seq AS BIGINT) AS load_seq, h.source AS cluster_source,
       CAST(h.load_seq AS BIGINT) AS cluster_load_seq, CAST(s.cluster_size AS BIGINT) AS cluster_size
FROM nodes n JOIN label l ON l.node_id = n.node_id JOIN nodes h ON h.node_id = l.head
JOIN sized s ON s.head = l.head
"""
