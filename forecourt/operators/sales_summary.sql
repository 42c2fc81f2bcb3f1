-- dm_sales_summary: revenue per month, price class and model over sales outside duplicate groups.
SELECT periode, class, model, CAST(sum(price) AS BIGINT) AS total, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM (SELECT strftime(invoice_date, '%Y-%m') AS periode,
             CASE WHEN price >= 400000000 THEN 'HIGH' WHEN price >= 250000000 THEN 'MEDIUM'
                  WHEN price >= 100000000 THEN 'LOW' ELSE 'UNKNOWN' END AS class,
             model, price
      FROM ({{clean_sales}}) WHERE is_duplicate_flag = 0)
GROUP BY periode, class, model
