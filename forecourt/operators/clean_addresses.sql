-- Landed addresses: a listed city or province gets its listed spelling, any other name a capital first letter only.
WITH cities(listed_city) AS (VALUES ('Jakarta Pusat'), ('Jakarta Utara'), ('Jakarta Selatan'), ('Jakarta Barat'), ('Jakarta Timur'), ('Tangerang Selatan')),
provinces(listed_province) AS (VALUES ('DKI Jakarta'), ('Jawa Barat'), ('Jawa Tengah'), ('Jawa Timur'))
SELECT id, customer_id, address, coalesce(listed_city, upper(left(city, 1)) || lower(city[2:])) AS city,
       coalesce(listed_province, upper(left(province, 1)) || lower(province[2:])) AS province, created_at
FROM customer_addresses_raw LEFT JOIN cities ON lower(city) = lower(listed_city) LEFT JOIN provinces ON lower(province) = lower(listed_province)
