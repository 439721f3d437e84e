WITH activity AS (
    SELECT c.company_id, product_area, (epoch_us(created_at) - epoch_us(signed_up_at)) // 604800000000 AS week_no
    FROM companies c JOIN usage_events e ON c.company_id = e.company_id AND created_at >= signed_up_at
), members AS (
    SELECT company_id, date_trunc('month', signed_up_at)::DATE AS signup_month,
           company_id IN (
               SELECT company_id FROM activity WHERE week_no = 0 AND product_area IN ('Timesheets', 'timesheets')
           ) AS timesheets_active
    FROM companies
    WHERE signed_up_at IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY signup_month, timesheets_active) AS cohort_companies FROM members
)
SELECT signup_month, timesheets_active, week_no::INTEGER AS week_no, cohort_companies,
       count(DISTINCT company_id) AS active_companies, active_companies / cohort_companies AS retention_rate
FROM sized JOIN activity USING (company_id)
GROUP BY 1, 2, 3, 4
