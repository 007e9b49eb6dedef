WITH rates AS (
  SELECT ad_id, sum(clicks) / sum(greatest(clicks, 1)) AS rate FROM kept GROUP BY ad_id
), matches AS (
  SELECT doc, ad_id, count(*) AS matched, coalesce(max(rate), 0.0) AS rate
  FROM (SELECT DISTINCT ad_id, unnest(regexp_extract_all(keyword_text, '[^ \t\n\r\f]+')) AS term FROM ad_catalog)
  JOIN postings USING (term) LEFT JOIN rates USING (ad_id)
  GROUP BY doc, ad_id
)
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY matched DESC, rate DESC, ad_id))::INT AS place,
       ad_id, matched, rate
FROM matches QUALIFY place <= 3
