-- Rows stored by the alternative-rules refresh: the four clean tables keep every input row.
SELECT 'customers_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM customers_raw
UNION ALL SELECT 'sales_clean', CAST(count(*) AS BIGINT) FROM sales_raw
UNION ALL SELECT 'after_sales_clean', CAST(count(*) AS BIGINT) FROM after_sales_raw
UNION ALL SELECT 'customer_addresses_clean', CAST(count(*) AS BIGINT) FROM customer_addresses_raw
