-- Distinct paying orgs per method: whole calendar unit of each paying date, and running.
WITH params AS (
  SELECT current_date - 1 AS as_of -- as_of
), m AS (
  SELECT payment_date, org_id, 'Credit Card' AS method, cc_amount AS amount FROM payments
  UNION ALL SELECT payment_date, org_id, 'Instapay', instapay_amount FROM payments
  UNION ALL SELECT payment_date, org_id, 'ACH', ach_amount FROM payments
), q AS (
  SELECT * FROM m WHERE amount > 1 AND payment_date <= (SELECT as_of FROM params)
), days AS (SELECT DISTINCT method, payment_date AS date FROM q),
grains AS (SELECT * FROM (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year'), ('running')) t(grain))
SELECT d.date, d.method, g.grain, count(DISTINCT q.org_id) AS attached
FROM days d CROSS JOIN grains g
JOIN q ON q.method = d.method AND (CASE WHEN g.grain = 'running' THEN q.payment_date <= d.date
                                        ELSE date_trunc(g.grain, q.payment_date) = date_trunc(g.grain, d.date) END)
GROUP BY 1, 2, 3
