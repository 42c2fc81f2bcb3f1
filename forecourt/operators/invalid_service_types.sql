-- Visits per service type that is not one of the known codes.
SELECT service_type, CAST(count(*) AS BIGINT) AS rows FROM after_sales_raw
WHERE service_type IS NULL OR service_type NOT IN ('BP', 'PM', 'GR') GROUP BY service_type
