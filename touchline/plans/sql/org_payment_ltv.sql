-- Payment volume per org over its first 365 days, and whether that year is complete.
WITH o AS (SELECT org_id, CAST(timezone('UTC', created_at) AS DATE) AS start FROM orgs),
mx AS (SELECT max(payment_date) AS latest FROM payments)
SELECT o.org_id,
       CAST(coalesce(sum(coalesce(p.cc_amount, 0) + coalesce(p.instapay_amount, 0) + coalesce(p.ach_amount, 0)), 0)
            AS DECIMAL(38,2)) AS first_year_gmv,
       count(p.org_id) AS payments_count,
       coalesce(o.start + 365 <= (SELECT latest FROM mx), false) AS complete
FROM o LEFT JOIN payments p ON p.org_id = o.org_id AND p.payment_date >= o.start AND p.payment_date <= o.start + 364
GROUP BY o.org_id, o.start
