-- sales_clean with models compared ignoring case and accents in the duplicate key.
SELECT vin, customer_id, model, invoice_date,
       CASE WHEN regexp_matches(replace(price, '.', ''), '^ *-?[0-9]+ *$')
            THEN TRY_CAST(trim(replace(price, '.', '')) AS BIGINT) END AS price,
       CASE WHEN count(*) OVER (PARTITION BY customer_id, lower(strip_accents(model)), invoice_date) > 1 THEN 1 ELSE 0 END
           AS is_duplicate_flag,
       created_at
FROM sales_raw
