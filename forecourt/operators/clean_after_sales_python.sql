-- Orphan flag as set membership among sold vins, null matching null; one row per visit.
SELECT service_ticket, vin, customer_id, model, service_date, service_type, created_at,
       CASE WHEN EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM a.vin) THEN 0 ELSE 1 END AS is_orphan_vin
FROM after_sales_raw a
