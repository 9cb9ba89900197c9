SELECT * REPLACE (replace(cid, '-', '') AS cid) FROM standardized_countries
