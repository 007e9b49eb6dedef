WITH first_clicks AS (
  SELECT impression_id, kept.referrer, min(click.ts - kept.ts) AS delay
  FROM kept JOIN valid_clicks AS click USING (impression_id) WHERE click.ts >= kept.ts GROUP BY ALL
), sorted AS (
  SELECT referrer, count(*) AS delays, list(delay ORDER BY delay) AS ascending FROM first_clicks GROUP BY referrer
)
SELECT referrer, delays, ascending[(delays * 50 + 99) // 100] AS p50_ms, ascending[(delays * 90 + 99) // 100] AS p90_ms,
       ascending[(delays * 99 + 99) // 100] AS p99_ms, ascending[-1] AS max_ms
FROM sorted
