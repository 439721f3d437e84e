SELECT companies.company_id, count(created_at) AS first_week_events,
       min(created_at) FILTER (product_area IN ('Timesheets', 'timesheets')) AS first_timesheet_at,
       first_timesheet_at IS NOT NULL AS timesheets_active
FROM companies
LEFT JOIN usage_events
    ON usage_events.company_id = companies.company_id
   AND created_at >= signed_up_at
   AND created_at < signed_up_at + INTERVAL 168 HOURS
GROUP BY companies.company_id
