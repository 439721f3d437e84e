WITH events AS (
    SELECT *, product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7 AS qualifies FROM usage_feed
)
SELECT company_id, count(*) FILTER (qualifies) > 0 AS timesheets_active_first_week,
       min(created_at) FILTER (qualifies) AS first_active_at, min(received_at) FILTER (qualifies) AS known_since
FROM events
GROUP BY company_id
