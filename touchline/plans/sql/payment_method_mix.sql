-- Monthly qualifying volume, payers and share of volume per method.
WITH m AS (
  SELECT payment_date, org_id, 'Credit Card' AS method, cc_amount AS amount FROM payments
  UNION ALL SELECT payment_date, org_id, 'Instapay', instapay_amount FROM payments
  UNION ALL SELECT payment_date, org_id, 'ACH', ach_amount FROM payments
), q AS (SELECT *, CAST(date_trunc('month', payment_date) AS DATE) AS month FROM m WHERE amount > 1),
months AS (SELECT DISTINCT month FROM q),
methods AS (SELECT * FROM (VALUES ('Credit Card'), ('Instapay'), ('ACH')) t(method)),
agg AS (SELECT month, method, sum(amount) AS gmv, count(DISTINCT org_id) AS payers FROM q GROUP BY 1, 2),
tot AS (SELECT month, sum(amount) AS total FROM q GROUP BY 1)
SELECT x.month, x.method, CAST(coalesce(a.gmv, 0) AS DECIMAL(38,2)) AS gmv,
       CAST(coalesce(a.payers, 0) AS BIGINT) AS payers,
       CAST(coalesce(a.gmv, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS gmv_share
FROM (SELECT * FROM months CROSS JOIN methods) x
LEFT JOIN agg a ON a.month = x.month AND a.method = x.method
JOIN tot t ON t.month = x.month
