-- Addresses copied unchanged with their lineage, as the alternative script does.
SELECT id, customer_id, address, city, province, created_at, ingested_at, source_file FROM customer_addresses_raw
