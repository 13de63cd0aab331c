WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS line, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT line, place, word, count(*) OVER ahead = 35 AS whole,
           md5(string_agg(word, ' ') OVER ahead) AS digest
    FROM places
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT line, place, word, whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT line, place, word,
           bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (line)
GROUP BY line, doc_id
