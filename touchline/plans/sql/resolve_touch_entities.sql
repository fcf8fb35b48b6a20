-- Live touches with their owning entity (account if set, else lead).
SELECT touch_id,
       coalesce(account_id, lead_id) AS entity_id,
       CASE WHEN account_id IS NOT NULL THEN 'account' ELSE 'lead' END AS entity_type,
       created_at
FROM touches
WHERE is_deleted = 'False' AND (lead_id IS NOT NULL OR account_id IS NOT NULL)
