WITH all_events AS (FROM usage_events UNION ALL BY NAME FROM usage_feed)
SELECT task, company_id, location_id, device_os, total, timesheets_active_first_week
FROM (
    (
        SELECT 'b' AS task, location_id, count(*) AS total
        FROM all_events
        WHERE location_id IS NOT NULL
        GROUP BY location_id
        ORDER BY total DESC, location_id
        LIMIT 20
    )
    UNION ALL BY NAME
    SELECT 'c' AS task, company_id,
           count(*) FILTER (product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7) > 0
               AS timesheets_active_first_week
    FROM all_events
    GROUP BY company_id
    UNION ALL BY NAME
    SELECT 'd' AS task, location_id, device_os, count(*) AS total
    FROM all_events
    GROUP BY location_id, device_os
)
