SELECT created_at::DATE AS event_date, count(*) AS total_events, count(DISTINCT company_id) AS companies,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM usage_events
GROUP BY event_date
