-- Customers without any landed address row.
SELECT id, name FROM customers_raw c
WHERE NOT EXISTS (SELECT 1 FROM customer_addresses_raw a WHERE a.customer_id = c.id)
