-- Tickets recorded more than once, with the number of distinct versions.
SELECT service_ticket, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT service_ticket, vin, customer_id, model, service_date, service_type, created_at, count(*) AS n
      FROM after_sales_raw WHERE service_ticket IS NOT NULL GROUP BY ALL)
GROUP BY service_ticket HAVING sum(n) >= 2
