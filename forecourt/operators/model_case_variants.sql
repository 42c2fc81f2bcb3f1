-- Model names spelled more than one way, keyed by their trimmed upper case.
WITH m AS (SELECT model FROM sales_raw WHERE model IS NOT NULL
           UNION ALL SELECT model FROM after_sales_raw WHERE model IS NOT NULL),
k AS (SELECT upper(regexp_replace(model, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS model_key, model FROM m)
SELECT model_key, list_sort(list(DISTINCT model)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM k GROUP BY model_key HAVING count(DISTINCT model) >= 2
