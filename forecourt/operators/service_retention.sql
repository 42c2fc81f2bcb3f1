-- Every sale year with every later year in which one of its vehicles was serviced.
WITH first_sale AS (
  SELECT vin, strftime(min(invoice_date), '%Y') AS sale_year FROM sales_raw
  WHERE vin IS NOT NULL AND invoice_date IS NOT NULL GROUP BY vin
), serviced AS (
  SELECT sale_year, strftime(service_date, '%Y') AS service_year, count(DISTINCT vin) AS serviced
  FROM first_sale JOIN after_sales_raw USING (vin) GROUP BY ALL
), sold AS (SELECT sale_year, count(*) AS sold FROM first_sale GROUP BY sale_year)
SELECT sale_year, service_year, sold, serviced, serviced / sold AS share
FROM serviced JOIN sold USING (sale_year) WHERE service_year >= sale_year
