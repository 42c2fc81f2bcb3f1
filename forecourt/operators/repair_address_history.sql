-- One row per loaded record, the earliest load winning.
SELECT id, customer_id, address, city, province, created_at, ingested_at, source_file FROM (
    SELECT *, row_number() OVER (
               PARTITION BY id, source_file,
                            CASE WHEN id IS NULL THEN customer_id END, CASE WHEN id IS NULL THEN address END,
                            CASE WHEN id IS NULL THEN city END, CASE WHEN id IS NULL THEN province END,
                            CASE WHEN id IS NULL THEN created_at END
               ORDER BY ingested_at, address NULLS FIRST, city NULLS FIRST, province NULLS FIRST,
                        created_at NULLS FIRST, customer_id NULLS FIRST) AS rn
    FROM customer_addresses_raw)
WHERE rn = 1
