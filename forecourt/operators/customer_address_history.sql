-- The address in force at each time of a customer, then one row for each run of equal ones.
WITH times AS (
  SELECT customer_id, created_at AS since, first({'address': address, 'city': city, 'province': province}
         ORDER BY id DESC NULLS LAST, address NULLS FIRST, city NULLS FIRST, province NULLS FIRST) AS place
  FROM ({{clean_addresses}}) WHERE customer_id IS NOT NULL GROUP BY ALL
), numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS n FROM times
), starts AS (
  SELECT now.customer_id, now.place, now.since, now.n FROM numbered now LEFT JOIN numbered earlier ON earlier.customer_id = now.customer_id AND earlier.n = now.n - 1
  WHERE earlier.n IS NULL OR earlier.place IS DISTINCT FROM now.place
)
SELECT customer_id, place.address, place.city, place.province, since AS valid_from,
       (SELECT min(later.since) FROM starts later WHERE later.customer_id = starts.customer_id AND later.n > starts.n) AS valid_to
FROM starts
