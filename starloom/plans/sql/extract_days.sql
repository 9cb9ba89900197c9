-- The day that each field of the extracts names when it is read leniently.
WITH written AS (
    SELECT DISTINCT field, trim(replace(field, chr(13), ''), ' ') AS text
    FROM (SELECT unnest(f) AS field FROM extract_fields WHERE source_table <> 'crm_sales_details')
)
SELECT field, try_cast(replace(split_part(text, ' ', 1), '.', '-') AS DATE) AS day
FROM written
WHERE text NOT LIKE '0000%' AND regexp_full_match(
    text, '\d{4}(-\d\d?-\d\d?|\.\d\d?\.\d\d?)( ([01]\d|2[0-3])(:[0-5]\d){2})?')
