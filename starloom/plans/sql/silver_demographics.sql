SELECT * REPLACE (
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate
)
FROM unified_genders
