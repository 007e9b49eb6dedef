SELECT term, doc, occurrences FROM postings
