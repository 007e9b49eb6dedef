-- Every line of both logs, with the text from its first brace on.
log_lines AS (
  SELECT *, substr(raw_line, greatest(instr(raw_line, '{'), 1)) AS payload
  FROM (SELECT *, 'impression_log' AS source_log FROM impression_log
        UNION ALL BY NAME SELECT *, 'click_log' AS source_log FROM click_log)
),
-- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
checked_lines AS (
  SELECT *, starts_with(payload, '{') AND json_valid(payload) AND NOT regexp_matches(
              regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf') AS is_object
  FROM log_lines
),
-- Keys and values stand last to first, so that a search finds the last of a repeated key.
object_lines AS (
  SELECT *, list_reverse(json_keys(if(is_object, payload, '{}'))) AS json_keys,
            list_reverse(json_extract(if(is_object, payload, '{}'), '$.*')) AS json_values
  FROM checked_lines
),
field_lines AS (
  SELECT *,
    json_values[list_position(json_keys, 'impressionId')] ->> '$' AS id_text,
    json_values[list_position(json_keys, 'referrer')] ->> '$' AS referrer_text,
    json_values[list_position(json_keys, 'adId')] ->> '$' AS ad_text,
    json_values[list_position(json_keys, 'userId')] ->> '$' AS user_text,
    json_values[list_position(json_keys, 'device')] ->> '$' AS device_text,
    json_values[list_position(json_keys, 'ip')] ->> '$' AS ip_text,
    json_values[list_position(json_keys, 'ts')]::VARCHAR AS ts_json,
    json_values[list_position(json_keys, 'slot')]::VARCHAR AS slot_json
  FROM object_lines
),
records AS (
  SELECT source_log, log_file, line_no, raw_line, is_object, json_keys, json_values,
    make_timestamp(epoch_us(received_at)) AS received_at,
    contains(payload, 'referrer') AS is_impression,
    id_text IS NULL AS malformed,
    coalesce(id_text, '') AS impression_id,
    if(malformed, '', referrer_text) AS referrer,
    if(malformed, '', ad_text) AS ad_id,
    if(NOT malformed AND regexp_full_match(ts_json, '-0|\d{1,13}'), TRY_CAST(ts_json AS BIGINT), NULL) AS ts,
    if(malformed, NULL, user_text) AS user_id,
    if(malformed, NULL, device_text) AS device,
    if(NOT malformed AND regexp_full_match(slot_json, '-0|\d{1,13}'), TRY_CAST(slot_json AS BIGINT), NULL) AS slot,
    if(malformed, NULL, ip_text) AS ip
  FROM field_lines
),
valid_impressions AS (SELECT * FROM records WHERE NOT malformed AND is_impression),
valid_clicks AS (SELECT * FROM records WHERE NOT malformed AND NOT is_impression),
on_time AS (SELECT * FROM records WHERE abs(epoch_us(received_at) - ts * 1000) <= 3600000000),
-- One row per id of any record, malformed ones too.
attributed AS (
  SELECT impression_id, if(shown, referrer, '') AS referrer, if(shown, ad_id, '') AS ad_id,
         coalesce(clicks, 0) AS clicks, shown IS NOT NULL AS has_impression
  FROM (SELECT impression_id, referrer, ad_id, true AS shown FROM records WHERE is_impression
        QUALIFY row_number() OVER (
          PARTITION BY impression_id ORDER BY referrer DESC NULLS LAST, ad_id DESC NULLS LAST) = 1)
  FULL JOIN (SELECT impression_id, count(*) AS clicks FROM records WHERE NOT is_impression GROUP BY ALL)
    USING (impression_id)
),
-- One valid impression per id, with its number of valid clicks.
kept AS (
  SELECT impression_id, referrer, ad_id, ts, user_id, device, slot,
         make_timestamp(ts * 1000)::DATE AS event_day, coalesce(clicks, 0) AS clicks
  FROM valid_impressions
  LEFT JOIN (SELECT impression_id, count(*) AS clicks FROM valid_clicks GROUP BY ALL) USING (impression_id)
  QUALIFY row_number() OVER (
    PARTITION BY impression_id
    ORDER BY referrer DESC NULLS LAST, ad_id DESC NULLS LAST, ts DESC NULLS LAST,
             user_id DESC NULLS LAST, device DESC NULLS LAST, slot DESC NULLS LAST) = 1
)
