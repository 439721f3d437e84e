SELECT company_id,
       count(*) FILTER (product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7) > 0
           AS timesheets_active_first_week
FROM usage_events
GROUP BY ALL
