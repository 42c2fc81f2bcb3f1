-- Vehicles serviced under a customer other than their latest buyer.
WITH buyer AS (
  SELECT vin, customer_id, invoice_date FROM sales_raw WHERE vin IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY invoice_date DESC NULLS LAST, created_at DESC NULLS LAST, customer_id DESC) = 1)
SELECT b.vin, b.customer_id AS buyer_id, list_sort(list(DISTINCT a.customer_id)) AS other_customer_ids,
       min(a.service_date) AS first_visit, max(a.service_date) AS last_visit
FROM buyer b JOIN after_sales_raw a ON a.vin = b.vin AND a.customer_id <> b.customer_id
WHERE a.service_date >= coalesce(b.invoice_date, a.service_date)
GROUP BY b.vin, b.customer_id
