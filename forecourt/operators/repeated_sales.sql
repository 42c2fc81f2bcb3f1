-- Each combination of buyer, model and invoice day that several sales share.
SELECT customer_id AS buyer, model AS sold_model, invoice_date AS sold_on FROM sales_raw GROUP BY ALL HAVING count(*) > 1
