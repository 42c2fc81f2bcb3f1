-- The current version of each address record id, with its number of stored rows.
SELECT id, customer_id, address, city, province, created_at, source_file, versions FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS versions,
           row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                              created_at DESC NULLS LAST, address NULLS FIRST, city NULLS FIRST,
                              province NULLS FIRST, customer_id NULLS FIRST) AS rn
    FROM customer_addresses_raw WHERE id IS NOT NULL)
WHERE rn = 1
