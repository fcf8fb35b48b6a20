-- Spend per spend category at five calendar grains (whole period to the report date), rounded.
WITH params AS (
  SELECT current_date - 1 AS as_of -- as_of
), keys AS (
  SELECT DISTINCT coalesce(lower(channel), 'null') AS channel_key FROM touches
), s AS (
  SELECT a.date AS d, a.spend, coalesce(g.super_group, 'Other') AS category
  FROM ad_spend a
  LEFT JOIN channel_groups g ON lower(g.channel) = lower(a.channel)
  WHERE a.date <= (SELECT as_of FROM params) AND lower(a.channel) IN (SELECT channel_key FROM keys)
), cats AS (
  SELECT DISTINCT coalesce(g.super_group, 'Other') AS category
  FROM keys k LEFT JOIN channel_groups g ON lower(g.channel) = k.channel_key
), dates AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(timezone('UTC', created_at) AS DATE)) FROM touches),
                                     (SELECT as_of FROM params), INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT d.date, c.category,
  CAST(round(coalesce((SELECT sum(spend) FROM s WHERE s.category = c.category AND s.d = d.date), 0)) AS BIGINT) AS spend_day,
  CAST(round(coalesce((SELECT sum(spend) FROM s WHERE s.category = c.category AND date_trunc('week', s.d) = date_trunc('week', d.date)), 0)) AS BIGINT) AS spend_week,
  CAST(round(coalesce((SELECT sum(spend) FROM s WHERE s.category = c.category AND date_trunc('month', s.d) = date_trunc('month', d.date)), 0)) AS BIGINT) AS spend_month,
  CAST(round(coalesce((SELECT sum(spend) FROM s WHERE s.category = c.category AND date_trunc('quarter', s.d) = date_trunc('quarter', d.date)), 0)) AS BIGINT) AS spend_quarter,
  CAST(round(coalesce((SELECT sum(spend) FROM s WHERE s.category = c.category AND date_trunc('year', s.d) = date_trunc('year', d.date)), 0)) AS BIGINT) AS spend_year
FROM dates d CROSS JOIN cats c
