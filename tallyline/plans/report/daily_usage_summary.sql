SELECT created_at::DATE AS event_date, company_id, location_id, device_os, count(*) AS total_events,
       count(*) FILTER (product_area IN ('Timesheets', 'timesheets')) AS timesheet_events
FROM usage_events
GROUP BY ALL
