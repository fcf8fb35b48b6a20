-- Last-touch leads per category at five calendar grains, zero-filled to the report date.
WITH params AS (
  SELECT current_date - 1 AS as_of -- as_of
), t AS (
  SELECT * FROM touches
  WHERE is_deleted = 'False' AND (lead_id IS NOT NULL OR account_id IS NOT NULL)
    AND CAST(timezone('UTC', created_at) AS DATE) <= (SELECT as_of FROM params)
), ranked AS (
  SELECT *,
         CASE WHEN account_id IS NOT NULL
              THEN row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, touch_id DESC)
              ELSE row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, touch_id DESC) END AS rn
  FROM t
), lead_rows AS (
  SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS d, coalesce(g.super_group, 'Organic Other') AS category
  FROM ranked r LEFT JOIN channel_groups g ON lower(g.channel) = coalesce(lower(r.channel), 'null')
  WHERE r.rn = 1
), cats AS (
  SELECT DISTINCT coalesce(g.super_group, 'Organic Other') AS category
  FROM (SELECT DISTINCT coalesce(lower(channel), 'null') AS k FROM touches) k
  LEFT JOIN channel_groups g ON lower(g.channel) = k.k
), dates AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(timezone('UTC', created_at) AS DATE)) FROM touches),
                                     (SELECT as_of FROM params), INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT d.date, c.category,
  (SELECT count(*) FROM lead_rows l WHERE l.category = c.category AND l.d = d.date) AS leads_day,
  (SELECT count(*) FROM lead_rows l WHERE l.category = c.category AND date_trunc('week', l.d) = date_trunc('week', d.date)) AS leads_week,
  (SELECT count(*) FROM lead_rows l WHERE l.category = c.category AND date_trunc('month', l.d) = date_trunc('month', d.date)) AS leads_month,
  (SELECT count(*) FROM lead_rows l WHERE l.category = c.category AND date_trunc('quarter', l.d) = date_trunc('quarter', d.date)) AS leads_quarter,
  (SELECT count(*) FROM lead_rows l WHERE l.category = c.category AND date_trunc('year', l.d) = date_trunc('year', d.date)) AS leads_year
FROM dates d CROSS JOIN cats c
