-- DuckDB lowers letter by letter, so Unicode's two special cases, İ and a final Σ, come first.
WITH lowered AS (
  SELECT doc, term AS spelling,
         nfc_normalize(lower(regexp_replace(
           replace(term, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ($|[^\pL\pM])', '\1ς\2', 'g'))) AS word
  FROM tokens
), stripped AS (
  SELECT *, regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS term FROM lowered
)
SELECT term, doc, count(*) AS occurrences, count(DISTINCT spelling) AS spellings
FROM stripped WHERE term <> '' GROUP BY term, doc
