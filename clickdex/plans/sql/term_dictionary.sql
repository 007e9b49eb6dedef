SELECT term, row_number() OVER (ORDER BY term) AS term_no, occurrences, docs,
       (sum(occurrences) OVER (ORDER BY term) - occurrences)::BIGINT AS postings_before
FROM vocabulary
