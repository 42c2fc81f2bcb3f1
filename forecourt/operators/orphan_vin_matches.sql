WITH sold AS (SELECT DISTINCT vin AS sold_vin FROM sales_raw WHERE vin IS NOT NULL)
SELECT vin, sold_vin, count(*) AS visits
FROM after_sales_raw JOIN sold ON upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(sold_vin, '^\s+|\s+$', '', 'g'))
WHERE vin NOT IN (SELECT sold_vin FROM sold) AND trim(vin) <> ''
GROUP BY vin, sold_vin
