-- Lenient date of birth per customer: stripped, sentinel and empty null, '/' and '.' read as '-',
-- first valid form wins. {{swap}} is true to read year-first dates with a last field up to 12
-- as year-day-month.
WITH s AS (
    SELECT id, name, dob, created_at,
           regexp_replace(dob, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS st
    FROM customers_raw),
n AS (
    SELECT *, CASE WHEN st <> '' AND st <> '1900-01-01' THEN translate(st, '/.', '--') END AS v FROM s)
SELECT id, name, dob, created_at,
       CAST(CASE WHEN {{swap}} AND regexp_matches(v, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                      AND CAST(regexp_extract(v, '-([0-9]{1,2})$', 1) AS INTEGER) <= 12
                 THEN try_strptime(v, '%Y-%d-%m')
                 ELSE coalesce(
                      CASE WHEN regexp_matches(v, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(v, '%Y-%m-%d') END,
                      CASE WHEN regexp_matches(v, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(v, '%d-%m-%Y') END,
                      CASE WHEN regexp_matches(v, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(v, '%m-%d-%Y') END,
                      CASE WHEN regexp_matches(v, '^[0-9]{8}$') THEN try_strptime(v, '%Y%m%d') END,
                      CASE WHEN regexp_matches(v, '^[0-9]{1,2} \p{L}+ [0-9]{4}$') THEN try_strptime(v, '%d %b %Y') END,
                      CASE WHEN regexp_matches(v, '^[0-9]{1,2} \p{L}+ [0-9]{4}$') THEN try_strptime(v, '%d %B %Y') END,
                      CASE WHEN regexp_matches(v, '^\p{L}+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(v, '%b %d, %Y') END,
                      CASE WHEN regexp_matches(v, '^\p{L}+ [0-9]{1,2}, [0-9]{4}$') THEN try_strptime(v, '%B %d, %Y') END)
            END AS DATE) AS parsed
FROM n
