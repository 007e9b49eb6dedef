SELECT term, doc, coalesce(postings.occurrences, 0) AS old_occurrences,
       coalesce(changed_postings.occurrences, 0) AS new_occurrences
FROM postings FULL JOIN changed_postings USING (term, doc)
WHERE old_occurrences <> new_occurrences
