-- Source files whose rows carry two or more distinct load times.
SELECT source_file, CAST(count(DISTINCT ingested_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM customer_addresses_raw GROUP BY source_file HAVING count(DISTINCT ingested_at) >= 2
