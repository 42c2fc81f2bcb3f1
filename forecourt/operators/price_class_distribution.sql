-- Sales per price class before duplicates are removed.
SELECT CASE WHEN price >= 400000000 THEN 'HIGH' WHEN price >= 250000000 THEN 'MEDIUM'
            WHEN price >= 100000000 THEN 'LOW' ELSE 'UNKNOWN' END AS class,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(is_duplicate_flag) AS BIGINT) AS flagged
FROM ({{clean_sales}}) GROUP BY 1
