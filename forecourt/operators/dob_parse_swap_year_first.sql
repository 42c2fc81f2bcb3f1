-- Lenient dates of birth with the year-first swap, beside the raw text.
SELECT id, dob AS dob_raw, parsed AS dob FROM ({{lenient_dob|swap=true}})
