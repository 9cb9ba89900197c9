WITH people AS (
    -- DuckDB lower-cases letter by letter, which misses the dotted capital I and the final sigma.
    SELECT DISTINCT customer_id, birthdate, string_split(lower(regexp_replace(
               replace(first_name || ' ' || last_name, 'İ', 'i' || chr(775)),
               '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')), '') AS letters
    FROM dim_customers
    WHERE first_name <> '' AND last_name <> '' AND birthdate >= DATE '1924-01-01'
), pairs AS (
    -- DuckDB counts edits in bytes, so each letter of a pair is spelled with a byte of its own.
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           a.letters AS one, b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
)
SELECT DISTINCT customer_id_a, customer_id_b,
       levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN one], ''),
                   array_to_string([chr(list_position(alphabet, x)) FOR x IN other], ''))::INT
           AS distance
FROM pairs
WHERE distance <= 2
