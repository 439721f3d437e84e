SELECT event_action, count(*) AS total_events, count(DISTINCT company_id) AS companies, max(created_at) AS last_seen_at
FROM usage_events
WHERE product_area = 'Manager''s Log'
GROUP BY ALL
