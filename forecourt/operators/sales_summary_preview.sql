-- The first ten summary rows in report order, numbered.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY periode ASC NULLS FIRST, class ASC NULLS FIRST, model ASC NULLS FIRST) AS INTEGER)
               AS position, periode, class, model, total
    FROM ({{sales_summary}}))
WHERE position <= 10
