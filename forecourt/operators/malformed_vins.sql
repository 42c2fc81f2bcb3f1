-- Distinct vins per table that are not well-formed 17-character VINs.
SELECT 'sales_raw' AS table_name, vin, CAST(count(*) AS BIGINT) AS rows FROM sales_raw
WHERE vin IS NOT NULL AND NOT regexp_matches(vin, '^[A-HJ-NPR-Z0-9]{17}$') GROUP BY vin
UNION ALL
SELECT 'after_sales_raw', vin, CAST(count(*) AS BIGINT) FROM after_sales_raw
WHERE vin IS NOT NULL AND NOT regexp_matches(vin, '^[A-HJ-NPR-Z0-9]{17}$') GROUP BY vin
