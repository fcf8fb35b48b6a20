-- Every date from the first touch date to the report date x every channel key.
WITH params AS (
  SELECT current_date - 1 AS as_of -- as_of
), dates AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(timezone('UTC', created_at) AS DATE)) FROM touches),
                                     (SELECT as_of FROM params), INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT d.date, k.channel_key
FROM dates d CROSS JOIN (SELECT DISTINCT coalesce(lower(channel), 'null') AS channel_key FROM touches) k
