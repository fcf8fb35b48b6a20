-- Spend of each touch day's channel on the same day one month earlier (clamped to month end).
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', created_at) AS DATE) AS date, lower(channel) AS channel_key
  FROM touches WHERE is_deleted = 'False' AND channel IS NOT NULL
), s AS (
  SELECT date, lower(channel) AS channel_key, CAST(sum(spend) AS DECIMAL(38,2)) AS spend
  FROM ad_spend GROUP BY 1, 2
)
SELECT d.date, d.channel_key, CAST(d.date - INTERVAL 1 MONTH AS DATE) AS prior_date, s.spend AS prior_spend
FROM days d LEFT JOIN s ON s.date = CAST(d.date - INTERVAL 1 MONTH AS DATE) AND s.channel_key = d.channel_key
