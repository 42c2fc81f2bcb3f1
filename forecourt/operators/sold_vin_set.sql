-- Distinct non-null vins of sales.
SELECT DISTINCT vin FROM sales_raw WHERE vin IS NOT NULL
