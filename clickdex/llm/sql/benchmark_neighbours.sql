WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS unit, *
    FROM (SELECT true AS is_doc, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT false, item_id, text FROM benchmark)),
words AS (
    SELECT unit, is_doc, id,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
counts AS (SELECT unit, is_doc, id, term, count(*) AS tf FROM words GROUP BY ALL),
corpus AS (SELECT count(DISTINCT unit) AS n_docs, sum(tf) AS n_terms FROM counts WHERE is_doc),
postings AS (
    SELECT unit, id, term, tf,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
           100 - 75 + 75 * sum(tf) OVER (PARTITION BY unit) * n_docs // n_terms AS m
    FROM counts, corpus WHERE is_doc),
scores AS (
    SELECT i.unit AS item, i.id AS item_id, d.unit AS doc, d.id AS doc_id,
           sum(i.tf * w * (1000000000 * d.tf // (1000 * d.tf + 8 * m)))::BIGINT AS score
    FROM counts i JOIN postings d USING (term) WHERE NOT i.is_doc
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS FIRST))::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
