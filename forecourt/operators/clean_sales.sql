-- Sales with their price as a number, and 1 for those that share buyer, model and invoice day with another.
WITH priced AS (SELECT *, trim(replace(price, '.', '')) AS digits FROM sales_raw)
SELECT vin, customer_id, model, invoice_date, CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS price,
       CAST(repeated.hit IS NOT NULL AS INTEGER) AS is_duplicate_flag, created_at
FROM priced LEFT JOIN (SELECT *, 1 AS hit FROM ({{repeated_sales}})) repeated
  ON customer_id IS NOT DISTINCT FROM buyer AND model IS NOT DISTINCT FROM sold_model AND invoice_date IS NOT DISTINCT FROM sold_on
