-- Rows per table whose customer reference is null or unknown.
WITH ids AS (SELECT DISTINCT id FROM customers_raw),
t AS (SELECT 'sales_raw' AS table_name, customer_id FROM sales_raw
      UNION ALL SELECT 'after_sales_raw', customer_id FROM after_sales_raw
      UNION ALL SELECT 'customer_addresses_raw', customer_id FROM customer_addresses_raw),
names AS (SELECT * FROM (VALUES ('sales_raw'), ('after_sales_raw'), ('customer_addresses_raw')) v(table_name)),
reasons AS (SELECT * FROM (VALUES ('null'), ('unknown')) r(reason)),
c AS (SELECT table_name,
             CASE WHEN customer_id IS NULL THEN 'null'
                  WHEN customer_id NOT IN (SELECT id FROM ids) THEN 'unknown' END AS reason
      FROM t)
SELECT n.table_name, r.reason,
       CAST((SELECT count(*) FROM c WHERE c.table_name = n.table_name AND c.reason = r.reason) AS BIGINT) AS rows
FROM names n CROSS JOIN reasons r
