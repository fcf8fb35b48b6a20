-- Exact spend, clicks and impressions per date and lower-cased channel.
SELECT date, lower(channel) AS channel_key, CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
FROM ad_spend GROUP BY 1, 2
