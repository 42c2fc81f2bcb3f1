-- Vins with two or more sales rows.
SELECT vin, CAST(count(*) AS BIGINT) AS sales, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM sales_raw WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) >= 2
