-- Both results of every raw row, then one line for each value whose results differ.
WITH results AS (
  SELECT 'customers_raw' AS table_name, 'dob' AS column_name, dob AS raw_value,
         CAST(CASE WHEN dob = '1900-01-01' THEN NULL
                   WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')
                   WHEN regexp_full_match(dob, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(dob, '%Y/%m/%d')
                   WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dob, '%d/%m/%Y') END AS DATE)::VARCHAR AS sql_value,
         parsed::VARCHAR AS script_value
  FROM ({{lenient_dob|swap=false}})
  UNION ALL
  SELECT 'customers_raw', 'customer_type', name, CASE WHEN regexp_matches(upper(name), '^(PT|CV|UD) ') THEN 'COMPANY' ELSE 'INDIVIDUAL' END, customer_type
  FROM ({{clean_customers_python}})
  UNION ALL
  SELECT 'sales_raw', 'price', price, CASE WHEN regexp_full_match(dotless, '-?[0-9]+') THEN TRY_CAST(dotless AS BIGINT) END::VARCHAR,
         CASE WHEN regexp_full_match(plain, '-?[0-9]+') THEN TRY_CAST(plain AS BIGINT) END::VARCHAR
  FROM (SELECT price, trim(replace(price, '.', '')) AS dotless, regexp_replace(translate(price, '.,', ''), '^\s+|\s+$', '', 'g') AS plain FROM sales_raw)
  UNION ALL
  SELECT 'after_sales_raw', 'is_orphan_vin', vin, (vin IS NULL OR vin NOT IN (SELECT vin FROM sales_raw WHERE vin IS NOT NULL))::INTEGER::VARCHAR, is_orphan_vin::VARCHAR
  FROM ({{clean_after_sales_python}})
  UNION ALL
  SELECT 'customer_addresses_raw', unnest(['city', 'province']), unnest([raw.city, raw.province]), unnest([clean.city, clean.province]), unnest([raw.city, raw.province])
  FROM (SELECT row_number() OVER () AS n, * FROM customer_addresses_raw) raw JOIN (SELECT row_number() OVER () AS n, * FROM ({{clean_addresses}})) clean USING (n)
)
SELECT table_name, column_name, raw_value, sql_value, script_value, count(*) AS rows FROM results WHERE sql_value IS DISTINCT FROM script_value GROUP BY ALL
