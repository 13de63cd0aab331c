WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
), postings AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            AS weight,
        10 + (90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs) // n_terms AS norm
    FROM counts, totals
), scores AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN postings USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
