-- Address rows per cleaned city.
SELECT city, CAST(count(*) AS BIGINT) AS addresses FROM ({{clean_addresses}}) GROUP BY city
