-- customers_clean under the alternative script rules: lenient dates, five company prefixes.
SELECT id, name, parsed AS dob,
       CASE WHEN starts_with(upper(name), 'PT ') OR starts_with(upper(name), 'CV ') OR starts_with(upper(name), 'UD ')
              OR starts_with(upper(name), 'KOPERASI ') OR starts_with(upper(name), 'YAYASAN ')
            THEN 'COMPANY' ELSE 'INDIVIDUAL' END AS customer_type,
       created_at
FROM ({{lenient_dob|swap=false}})
