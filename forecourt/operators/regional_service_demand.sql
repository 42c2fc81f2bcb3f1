-- Ranks a customer's periods for every visit: those begun by its day first, the latest of them first, then the earliest of the others.
WITH visits AS (SELECT row_number() OVER () AS visit, * FROM after_sales_raw
), ranked AS (
  SELECT v.*, h.province, h.city, row_number() OVER (PARTITION BY v.visit ORDER BY
    CASE WHEN v.service_date IS NULL OR h.valid_from IS NULL OR h.valid_from::DATE <= v.service_date THEN 0 ELSE 1 END,
    CASE WHEN v.service_date IS NULL OR h.valid_from::DATE <= v.service_date THEN h.valid_from END DESC NULLS LAST, h.valid_from) AS choice
  FROM visits v LEFT JOIN ({{customer_address_history}}) h USING (customer_id)
)
SELECT strftime(service_date, '%Y') AS periode, province, city, count(DISTINCT service_ticket) AS visits, count(DISTINCT vin) AS vehicles
FROM ranked WHERE choice = 1 GROUP BY ALL
