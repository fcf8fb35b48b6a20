-- Earliest live touch per lead, lower-cased channel and 10-minute UTC bucket.
WITH t AS (
  SELECT DISTINCT touch_id, lead_id, lower(channel) AS channel_key, created_at,
         to_timestamp(floor(epoch(created_at) / 600) * 600) AS bucket_start
  FROM touches
  WHERE is_deleted = 'False' AND lead_id IS NOT NULL AND channel IS NOT NULL
)
SELECT touch_id, lead_id, channel_key, created_at, bucket_start
FROM (SELECT *, row_number() OVER (PARTITION BY lead_id, channel_key, bucket_start
                                   ORDER BY created_at ASC, touch_id ASC) AS rn FROM t)
WHERE rn = 1
