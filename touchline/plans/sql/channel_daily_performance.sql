-- Live touches, distinct leads, spend, clicks and impressions per date and channel key.
WITH t AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, coalesce(lower(channel), 'null') AS channel_key,
         count(DISTINCT touch_id) AS touches, count(DISTINCT lead_id) AS leads
  FROM touches WHERE is_deleted = 'False' GROUP BY 1, 2
), s AS (
  SELECT date, lower(channel) AS channel_key, sum(spend) AS spend, sum(clicks) AS clicks,
         sum(impressions) AS impressions
  FROM ad_spend GROUP BY 1, 2
)
SELECT coalesce(t.date, s.date) AS date, coalesce(t.channel_key, s.channel_key) AS channel_key,
       CAST(coalesce(t.touches, 0) AS BIGINT) AS touches, CAST(coalesce(t.leads, 0) AS BIGINT) AS leads,
       CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(s.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(s.impressions, 0) AS BIGINT) AS impressions,
       CASE WHEN coalesce(t.touches, 0) > 0 THEN CAST(coalesce(s.spend, 0) AS DOUBLE) / t.touches END AS spend_per_touch
FROM t FULL JOIN s ON t.date = s.date AND t.channel_key = s.channel_key
