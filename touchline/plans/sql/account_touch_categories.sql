-- Account touches, latest per account, raw channel and 10-minute bucket, with category.
WITH t AS (
  SELECT DISTINCT touch_id, account_id, channel, created_at,
         to_timestamp(floor(epoch(created_at) / 600) * 600) AS bucket_start
  FROM touches
  WHERE is_deleted = 'False' AND account_id IS NOT NULL
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, channel, bucket_start
                                              ORDER BY created_at DESC, touch_id DESC) AS rn FROM t)
  WHERE rn = 1
)
SELECT k.touch_id, k.account_id, k.created_at, coalesce(lower(k.channel), 'null') AS channel,
       coalesce(g.super_group, 'Organic Other') AS category
FROM kept k LEFT JOIN channel_groups g ON lower(g.channel) = coalesce(lower(k.channel), 'null')
