-- Mean predicted lifetime value of prospects and of accounts per touch day and channel.
WITH t AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, lower(channel) AS channel_key, lead_id, account_id
  FROM touches WHERE is_deleted = 'False' AND channel IS NOT NULL
), base AS (SELECT DISTINCT date, channel_key FROM t),
p AS (
  SELECT x.date, x.channel_key, avg(l.predicted_ltv) AS prospect_ltv
  FROM (SELECT DISTINCT date, channel_key, lead_id FROM t WHERE account_id IS NULL AND lead_id IS NOT NULL) x
  JOIN leads l ON l.lead_id = x.lead_id GROUP BY 1, 2
), a AS (
  SELECT x.date, x.channel_key, avg(c.predicted_ltv) AS account_ltv
  FROM (SELECT DISTINCT date, channel_key, account_id FROM t WHERE account_id IS NOT NULL) x
  JOIN accounts c ON c.account_id = x.account_id GROUP BY 1, 2
)
SELECT b.date, b.channel_key, CAST(p.prospect_ltv AS DOUBLE) AS prospect_ltv, CAST(a.account_ltv AS DOUBLE) AS account_ltv
FROM base b LEFT JOIN p USING (date, channel_key) LEFT JOIN a USING (date, channel_key)
