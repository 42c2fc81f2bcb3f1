-- Records as nodes of an account: every record counts those of its own kind, name and date of birth.
WITH named AS (
  SELECT c.id, trim(regexp_replace(strip_accents(upper(c.name)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS k, nullif(d.dob, DATE '1900-01-01') AS born
  FROM customers_raw c JOIN ({{clean_customers_python}}) d USING (id)
), kinds AS (
  SELECT *, CASE WHEN regexp_matches(k, '^(PT|CV|UD|KOPERASI|YAYASAN) ') THEN 'company' WHEN k <> '' AND born IS NOT NULL THEN born::VARCHAR ELSE 'alone ' || id END AS kind
  FROM named
)
SELECT id, min(id) OVER same AS account_id, count(*) OVER same AS records FROM kinds WINDOW same AS (PARTITION BY k, kind)
