WITH paused AS (
    SELECT *,
           created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTES AS opens
    FROM usage_events
    WHERE user_id > 0 AND created_at IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no FROM paused
)
SELECT user_id, session_no::INTEGER AS session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS total_events, count(*) FILTER (product_area IN ('Timesheets', 'timesheets')) AS timesheet_events
FROM numbered
GROUP BY ALL
