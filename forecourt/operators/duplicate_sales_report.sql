-- Sales flagged as part of a duplicate group.
SELECT vin, customer_id, model, invoice_date, price FROM ({{clean_sales}}) WHERE is_duplicate_flag = 1
