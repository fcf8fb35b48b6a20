-- Broken promises of the exports: NULLs in required columns, keys shared by several rows (copies of a row may
-- repeat in touches, plan_history and task_log).
SELECT * FROM (
SELECT 'channel_groups' AS "table", 'not_null' AS rule, 'channel' AS "column", count(*) AS "rows" FROM channel_groups WHERE channel IS NULL
UNION ALL
SELECT 'channel_groups', 'unique_key', 'channel', coalesce(sum(n), 0) FROM (SELECT channel, count(*) AS n FROM channel_groups GROUP BY channel HAVING count(*) > 1)
UNION ALL
SELECT 'leads' AS "table", 'not_null' AS rule, 'company' AS "column", count(*) AS "rows" FROM leads WHERE company IS NULL
UNION ALL
SELECT 'leads' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM leads WHERE created_at IS NULL
UNION ALL
SELECT 'leads' AS "table", 'not_null' AS rule, 'lead_id' AS "column", count(*) AS "rows" FROM leads WHERE lead_id IS NULL
UNION ALL
SELECT 'leads', 'unique_key', 'lead_id', coalesce(sum(n), 0) FROM (SELECT lead_id, count(*) AS n FROM leads GROUP BY lead_id HAVING count(*) > 1)
UNION ALL
SELECT 'accounts' AS "table", 'not_null' AS rule, 'account_id' AS "column", count(*) AS "rows" FROM accounts WHERE account_id IS NULL
UNION ALL
SELECT 'accounts' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM accounts WHERE created_at IS NULL
UNION ALL
SELECT 'accounts' AS "table", 'not_null' AS rule, 'is_deleted' AS "column", count(*) AS "rows" FROM accounts WHERE is_deleted IS NULL
UNION ALL
SELECT 'accounts' AS "table", 'not_null' AS rule, 'name' AS "column", count(*) AS "rows" FROM accounts WHERE name IS NULL
UNION ALL
SELECT 'accounts', 'unique_key', 'account_id', coalesce(sum(n), 0) FROM (SELECT account_id, count(*) AS n FROM accounts GROUP BY account_id HAVING count(*) > 1)
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM orgs WHERE created_at IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'name' AS "column", count(*) AS "rows" FROM orgs WHERE name IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'org_id' AS "column", count(*) AS "rows" FROM orgs WHERE org_id IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'payment_plan_id' AS "column", count(*) AS "rows" FROM orgs WHERE payment_plan_id IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'projects' AS "column", count(*) AS "rows" FROM orgs WHERE projects IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'staff_changes' AS "column", count(*) AS "rows" FROM orgs WHERE staff_changes IS NULL
UNION ALL
SELECT 'orgs' AS "table", 'not_null' AS rule, 'tags' AS "column", count(*) AS "rows" FROM orgs WHERE tags IS NULL
UNION ALL
SELECT 'orgs', 'unique_key', 'org_id', coalesce(sum(n), 0) FROM (SELECT org_id, count(*) AS n FROM orgs GROUP BY org_id HAVING count(*) > 1)
UNION ALL
SELECT 'touches' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM touches WHERE created_at IS NULL
UNION ALL
SELECT 'touches' AS "table", 'not_null' AS rule, 'loaded_at' AS "column", count(*) AS "rows" FROM touches WHERE loaded_at IS NULL
UNION ALL
SELECT 'touches' AS "table", 'not_null' AS rule, 'touch_id' AS "column", count(*) AS "rows" FROM touches WHERE touch_id IS NULL
UNION ALL
SELECT 'touches', 'unique_key', 'touch_id', coalesce(sum(n), 0) FROM (SELECT touch_id, count(*) AS n FROM (SELECT DISTINCT * FROM touches) GROUP BY touch_id HAVING count(*) > 1)
UNION ALL
SELECT 'demos' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM demos WHERE created_at IS NULL
UNION ALL
SELECT 'demos' AS "table", 'not_null' AS rule, 'demo_id' AS "column", count(*) AS "rows" FROM demos WHERE demo_id IS NULL
UNION ALL
SELECT 'demos' AS "table", 'not_null' AS rule, 'record_type' AS "column", count(*) AS "rows" FROM demos WHERE record_type IS NULL
UNION ALL
SELECT 'demos', 'unique_key', 'demo_id', coalesce(sum(n), 0) FROM (SELECT demo_id, count(*) AS n FROM demos GROUP BY demo_id HAVING count(*) > 1)
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'account_id' AS "column", count(*) AS "rows" FROM opportunities WHERE account_id IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'created_at' AS "column", count(*) AS "rows" FROM opportunities WHERE created_at IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'is_closed' AS "column", count(*) AS "rows" FROM opportunities WHERE is_closed IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'is_deleted' AS "column", count(*) AS "rows" FROM opportunities WHERE is_deleted IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'line_items' AS "column", count(*) AS "rows" FROM opportunities WHERE line_items IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'opportunity_id' AS "column", count(*) AS "rows" FROM opportunities WHERE opportunity_id IS NULL
UNION ALL
SELECT 'opportunities' AS "table", 'not_null' AS rule, 'record_type' AS "column", count(*) AS "rows" FROM opportunities WHERE record_type IS NULL
UNION ALL
SELECT 'opportunities', 'unique_key', 'opportunity_id', coalesce(sum(n), 0) FROM (SELECT opportunity_id, count(*) AS n FROM opportunities GROUP BY opportunity_id HAVING count(*) > 1)
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'changed_at' AS "column", count(*) AS "rows" FROM plan_history WHERE changed_at IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'churn' AS "column", count(*) AS "rows" FROM plan_history WHERE churn IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'enrollment' AS "column", count(*) AS "rows" FROM plan_history WHERE enrollment IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'featurecount' AS "column", count(*) AS "rows" FROM plan_history WHERE featurecount IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'featuresum' AS "column", count(*) AS "rows" FROM plan_history WHERE featuresum IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'history_id' AS "column", count(*) AS "rows" FROM plan_history WHERE history_id IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'lit' AS "column", count(*) AS "rows" FROM plan_history WHERE lit IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'movetofree' AS "column", count(*) AS "rows" FROM plan_history WHERE movetofree IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'org_id' AS "column", count(*) AS "rows" FROM plan_history WHERE org_id IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'payment_plan_id' AS "column", count(*) AS "rows" FROM plan_history WHERE payment_plan_id IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'plan_id' AS "column", count(*) AS "rows" FROM plan_history WHERE plan_id IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'planchange' AS "column", count(*) AS "rows" FROM plan_history WHERE planchange IS NULL
UNION ALL
SELECT 'plan_history' AS "table", 'not_null' AS rule, 'saas' AS "column", count(*) AS "rows" FROM plan_history WHERE saas IS NULL
UNION ALL
SELECT 'plan_history', 'unique_key', 'history_id', coalesce(sum(n), 0) FROM (SELECT history_id, count(*) AS n FROM (SELECT DISTINCT * FROM plan_history) GROUP BY history_id HAVING count(*) > 1)
UNION ALL
SELECT 'payments' AS "table", 'not_null' AS rule, 'org_id' AS "column", count(*) AS "rows" FROM payments WHERE org_id IS NULL
UNION ALL
SELECT 'payments' AS "table", 'not_null' AS rule, 'payment_date' AS "column", count(*) AS "rows" FROM payments WHERE payment_date IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'campaign' AS "column", count(*) AS "rows" FROM ad_spend WHERE campaign IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'channel' AS "column", count(*) AS "rows" FROM ad_spend WHERE channel IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'clicks' AS "column", count(*) AS "rows" FROM ad_spend WHERE clicks IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'date' AS "column", count(*) AS "rows" FROM ad_spend WHERE date IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'impressions' AS "column", count(*) AS "rows" FROM ad_spend WHERE impressions IS NULL
UNION ALL
SELECT 'ad_spend' AS "table", 'not_null' AS rule, 'spend' AS "column", count(*) AS "rows" FROM ad_spend WHERE spend IS NULL
UNION ALL
SELECT 'movie_responses' AS "table", 'not_null' AS rule, 'fetched_at' AS "column", count(*) AS "rows" FROM movie_responses WHERE fetched_at IS NULL
UNION ALL
SELECT 'movie_responses' AS "table", 'not_null' AS rule, 'lookup_key' AS "column", count(*) AS "rows" FROM movie_responses WHERE lookup_key IS NULL
UNION ALL
SELECT 'movie_responses' AS "table", 'not_null' AS rule, 'seq' AS "column", count(*) AS "rows" FROM movie_responses WHERE seq IS NULL
UNION ALL
SELECT 'movie_responses', 'unique_key', 'seq', coalesce(sum(n), 0) FROM (SELECT seq, count(*) AS n FROM movie_responses GROUP BY seq HAVING count(*) > 1)
UNION ALL
SELECT 'task_log' AS "table", 'not_null' AS rule, 'list_id' AS "column", count(*) AS "rows" FROM task_log WHERE list_id IS NULL
UNION ALL
SELECT 'task_log' AS "table", 'not_null' AS rule, 'logged_at' AS "column", count(*) AS "rows" FROM task_log WHERE logged_at IS NULL
UNION ALL
SELECT 'task_log' AS "table", 'not_null' AS rule, 'op' AS "column", count(*) AS "rows" FROM task_log WHERE op IS NULL
UNION ALL
SELECT 'task_log' AS "table", 'not_null' AS rule, 'seq' AS "column", count(*) AS "rows" FROM task_log WHERE seq IS NULL
UNION ALL
SELECT 'task_log', 'unique_key', 'seq', coalesce(sum(n), 0) FROM (SELECT seq, count(*) AS n FROM (SELECT DISTINCT * FROM task_log) GROUP BY seq HAVING count(*) > 1)
UNION ALL
SELECT 'pages', 'not_null', 'page_id', count(*) FROM pages WHERE page_id IS NULL
UNION ALL
SELECT 'pages', 'unique_key', 'page_id', coalesce(sum(n), 0) FROM (SELECT page_id, count(*) AS n FROM pages GROUP BY page_id HAVING count(*) > 1)
UNION ALL
SELECT 'documents', 'not_null', 'doc_id', count(*) FROM documents WHERE doc_id IS NULL
UNION ALL
SELECT 'documents', 'unique_key', 'doc_id', coalesce(sum(n), 0) FROM (SELECT doc_id, count(*) AS n FROM documents GROUP BY doc_id HAVING count(*) > 1)
UNION ALL
SELECT 'wanted_titles', 'not_null', 'line_id', count(*) FROM wanted_titles WHERE line_id IS NULL
UNION ALL
SELECT 'wanted_titles', 'unique_key', 'line_id', coalesce(sum(n), 0) FROM (SELECT line_id, count(*) AS n FROM wanted_titles GROUP BY line_id HAVING count(*) > 1)
UNION ALL
SELECT 'wanted_titles', 'not_null', 'title', count(*) FROM wanted_titles WHERE title IS NULL
) WHERE "rows" > 0
