WITH events AS (
    SELECT company_id, record_id IS NULL AS in_history,
           coalesce(product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7, false) AS qualifies
    FROM (FROM usage_events UNION ALL BY NAME FROM usage_feed)
)
SELECT company_id, bool_or(qualifies) AS timesheets_active_first_week,
       CASE
           WHEN NOT bool_or(in_history) THEN 'new'
           WHEN bool_or(qualifies) AND NOT bool_or(qualifies AND in_history) THEN 'turned_on'
           ELSE 'unchanged'
       END AS change_kind
FROM events
GROUP BY company_id
