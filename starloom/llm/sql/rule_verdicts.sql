WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, place, [word, lead(word) OVER later, lead(word, 2) OVER later] AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM runs WHERE run[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS word FROM repeated)
    GROUP BY row_no
), measures AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_dup_lines > 30 * len(lines)
               OR 100 * n_symbols > 10 * word_chars AS failed
    FROM texts LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT host, count(*) AS total, count(*) FILTER (failed) AS failures
    FROM measures WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / total) AS mean, avg(1 / total) AS noise,
           (var_pop(failures / total) / nullif(mean * (1 - mean), 0) - noise)
               / nullif(1 - noise, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * strength) / (total + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM measures LEFT JOIN rates USING (host)
