-- Violations of each declared key and length rule of the raw tables.
WITH c AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM customers_raw)
SELECT 'customers_raw' AS table_name, 'id_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM c
UNION ALL SELECT 'customers_raw', 'id_repeated', CAST(count(*) FILTER (WHERE id_rows > 1) AS BIGINT) FROM c
UNION ALL SELECT 'customers_raw', 'name_too_long', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM c
UNION ALL SELECT 'customers_raw', 'dob_too_long', CAST(count(*) FILTER (WHERE length(dob) > 20) AS BIGINT) FROM c
UNION ALL SELECT 'sales_raw', 'vin_too_long', CAST(count(*) FILTER (WHERE length(vin) > 20) AS BIGINT) FROM sales_raw
UNION ALL SELECT 'sales_raw', 'model_too_long', CAST(count(*) FILTER (WHERE length(model) > 50) AS BIGINT) FROM sales_raw
UNION ALL SELECT 'sales_raw', 'price_too_long', CAST(count(*) FILTER (WHERE length(price) > 20) AS BIGINT) FROM sales_raw
UNION ALL SELECT 'after_sales_raw', 'service_ticket_too_long', CAST(count(*) FILTER (WHERE length(service_ticket) > 20) AS BIGINT) FROM after_sales_raw
UNION ALL SELECT 'after_sales_raw', 'vin_too_long', CAST(count(*) FILTER (WHERE length(vin) > 20) AS BIGINT) FROM after_sales_raw
UNION ALL SELECT 'after_sales_raw', 'model_too_long', CAST(count(*) FILTER (WHERE length(model) > 50) AS BIGINT) FROM after_sales_raw
UNION ALL SELECT 'after_sales_raw', 'service_type_too_long', CAST(count(*) FILTER (WHERE length(service_type) > 10) AS BIGINT) FROM after_sales_raw
UNION ALL SELECT 'customer_addresses_raw', 'address_too_long', CAST(count(*) FILTER (WHERE length(address) > 255) AS BIGINT) FROM customer_addresses_raw
UNION ALL SELECT 'customer_addresses_raw', 'city_too_long', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM customer_addresses_raw
UNION ALL SELECT 'customer_addresses_raw', 'province_too_long', CAST(count(*) FILTER (WHERE length(province) > 100) AS BIGINT) FROM customer_addresses_raw
UNION ALL SELECT 'customer_addresses_raw', 'source_file_too_long', CAST(count(*) FILTER (WHERE length(source_file) > 100) AS BIGINT) FROM customer_addresses_raw
UNION ALL SELECT 'customer_addresses_raw', 'ingested_at_null', CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) FROM customer_addresses_raw
