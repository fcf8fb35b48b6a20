-- Every channel key seen in touches with its lead and spend category.
WITH keys AS (SELECT DISTINCT coalesce(lower(channel), 'null') AS channel_key FROM touches)
SELECT k.channel_key,
       coalesce(g.super_group, 'Organic Other') AS category,
       coalesce(g.super_group, 'Other') AS spend_category
FROM keys k LEFT JOIN channel_groups g ON lower(g.channel) = k.channel_key
