WITH dated AS (
  SELECT *, date_trunc('week', received_at)::DATE AS week FROM records
), loads AS (
  SELECT week AS load_week, lead(week) OVER (ORDER BY week) AS next_week FROM (SELECT DISTINCT week FROM dated)
), ids AS (
  SELECT load_week, next_week, if(is_impression, referrer, '') AS referrer, if(is_impression, ad_id, '') AS ad_id,
         count(*) FILTER (NOT is_impression) OVER (PARTITION BY load_week, impression_id) AS clicks
  FROM loads JOIN dated ON week <= load_week
  QUALIFY row_number() OVER (
    PARTITION BY load_week, impression_id
    ORDER BY is_impression DESC, dated.referrer DESC NULLS LAST, dated.ad_id DESC NULLS LAST) = 1
), states AS (
  SELECT load_week, next_week, referrer, ad_id, sum(clicks) AS clicks, count(*) FILTER (clicks = 0) AS unclicked
  FROM ids GROUP BY ALL
), compared AS (
  SELECT load_week, referrer, ad_id, clicks, unclicked, 0 AS old_clicks, 0 AS old_unclicked FROM states
  UNION ALL
  SELECT next_week, referrer, ad_id, 0, 0, clicks, unclicked FROM states WHERE next_week IS NOT NULL
)
SELECT *, clicks / greatest(clicks + unclicked, 1) AS rate
FROM (SELECT load_week, referrer, ad_id, sum(clicks)::BIGINT AS clicks, sum(unclicked)::BIGINT AS unclicked
      FROM compared GROUP BY load_week, referrer, ad_id
      HAVING sum(compared.clicks - old_clicks) <> 0 OR sum(compared.unclicked - old_unclicked) <> 0)
