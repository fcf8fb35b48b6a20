-- Newest live touch per entity on or before the report date (yesterday, or the last touch date).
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
)
SELECT coalesce(r.account_id, r.lead_id) AS entity_id,
       CASE WHEN r.account_id IS NOT NULL THEN 'account' ELSE 'lead' END AS entity_type,
       r.touch_id, CAST(timezone('UTC', r.created_at) AS DATE) AS last_touch_date,
       coalesce(lower(r.channel), 'null') AS channel,
       CASE WHEN r.account_id IS NOT NULL THEN a.org_id ELSE l.org_id END AS org_id,
       1 AS leads
FROM ranked r
LEFT JOIN accounts a ON r.account_id IS NOT NULL AND a.account_id = r.account_id
LEFT JOIN leads l ON r.account_id IS NULL AND l.lead_id = r.lead_id
WHERE r.rn = 1
