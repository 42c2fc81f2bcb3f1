-- Rows entered more than 30 days after their business day, per table and month.
SELECT 'sales_raw' AS table_name, strftime(invoice_date, '%Y-%m') AS periode, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', invoice_date, CAST(created_at AS DATE)) > 30) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', invoice_date, CAST(created_at AS DATE))) AS INTEGER) AS max_delay_days
FROM sales_raw WHERE invoice_date IS NOT NULL AND created_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'after_sales_raw', strftime(service_date, '%Y-%m'), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE date_diff('day', service_date, CAST(created_at AS DATE)) > 30) AS BIGINT),
       CAST(max(date_diff('day', service_date, CAST(created_at AS DATE))) AS INTEGER)
FROM after_sales_raw WHERE service_date IS NOT NULL AND created_at IS NOT NULL GROUP BY 2
