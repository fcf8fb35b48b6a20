-- Latest live touch per entity, lower-cased channel and 10-minute UTC bucket.
WITH t AS (
  SELECT DISTINCT touch_id, coalesce(account_id, lead_id) AS entity_id, lower(channel) AS channel_key,
         subchannel, created_at, to_timestamp(floor(epoch(created_at) / 600) * 600) AS bucket_start
  FROM touches
  WHERE is_deleted = 'False' AND (lead_id IS NOT NULL OR account_id IS NOT NULL)
)
SELECT touch_id, entity_id, channel_key, subchannel, created_at, bucket_start
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, channel_key, bucket_start
                                   ORDER BY created_at DESC, touch_id DESC) AS rn FROM t)
WHERE rn = 1
