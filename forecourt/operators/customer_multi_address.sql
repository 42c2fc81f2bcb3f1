-- Customers with two or more distinct cleaned address triples.
SELECT customer_id, CAST(count(DISTINCT (address, city, province)) AS BIGINT) AS addresses,
       CAST(count(*) AS BIGINT) AS rows
FROM ({{clean_addresses}}) WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (address, city, province)) >= 2
