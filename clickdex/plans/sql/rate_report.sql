WITH rates AS (
  SELECT '[' || coalesce(referrer, 'null') || ', ' || coalesce(ad_id, 'null') || ']' AS pair_label,
         sum(clicks) / sum(greatest(clicks, 1)) AS rate
  FROM attributed GROUP BY pair_label
), spelled AS (
  SELECT *, ltrim(replace(split_part(rate::VARCHAR, 'e', 1), '.', ''), '0') AS digits FROM rates
)
SELECT pair_label,
       CASE WHEN rate = 0 OR rate >= 0.001 THEN rate::VARCHAR
            ELSE digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || floor(log10(rate))::INT
       END AS rate_text
FROM spelled
