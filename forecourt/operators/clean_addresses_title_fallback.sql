-- Addresses canonicalised by the SQL lookups, other names title-cased per run of letters.
SELECT id, customer_id, address,
       CASE upper(city)
            WHEN 'JAKARTA PUSAT' THEN 'Jakarta Pusat' WHEN 'JAKARTA UTARA' THEN 'Jakarta Utara'
            WHEN 'JAKARTA SELATAN' THEN 'Jakarta Selatan' WHEN 'JAKARTA BARAT' THEN 'Jakarta Barat'
            WHEN 'JAKARTA TIMUR' THEN 'Jakarta Timur' WHEN 'TANGERANG SELATAN' THEN 'Tangerang Selatan'
            ELSE array_to_string(list_transform(regexp_extract_all(city, '(\p{L}+|\P{L}+)'),
                 lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')
       END AS city,
       CASE upper(province)
            WHEN 'DKI JAKARTA' THEN 'DKI Jakarta' WHEN 'JAWA BARAT' THEN 'Jawa Barat'
            WHEN 'JAWA TENGAH' THEN 'Jawa Tengah' WHEN 'JAWA TIMUR' THEN 'Jawa Timur'
            ELSE array_to_string(list_transform(regexp_extract_all(province, '(\p{L}+|\P{L}+)'),
                 lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')
       END AS province,
       created_at
FROM customer_addresses_raw
