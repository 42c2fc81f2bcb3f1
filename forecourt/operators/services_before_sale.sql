-- Visits dated before the first recorded sale of the same vin.
WITH f AS (SELECT vin, min(invoice_date) AS first_sale FROM sales_raw
           WHERE vin IS NOT NULL AND invoice_date IS NOT NULL GROUP BY vin)
SELECT a.service_ticket, a.vin, a.service_date, f.first_sale
FROM after_sales_raw a JOIN f ON a.vin = f.vin
WHERE a.service_date IS NOT NULL AND a.service_date < f.first_sale
