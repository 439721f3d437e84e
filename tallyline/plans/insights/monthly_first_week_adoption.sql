WITH months AS (
    SELECT company_id, date_trunc('month', created_at)::DATE AS month_start,
           count(*) FILTER (product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7) > 0 AS flagged
    FROM usage_events
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY company_id, month_start
)
SELECT this.month_start, count(*) AS active_companies, count(*) FILTER (this.flagged) AS flagged_companies,
       count(*) FILTER (this.flagged AND previous.flagged) AS kept_companies,
       flagged_companies / active_companies AS adoption_rate
FROM months AS this
LEFT JOIN months AS previous
    ON previous.company_id = this.company_id AND previous.month_start + INTERVAL 1 MONTH = this.month_start
GROUP BY this.month_start
