WITH marked AS (
    SELECT *, company_id > 0 AND company_id NOT IN (SELECT company_id FROM companies) AS is_erased FROM usage_events
)
SELECT created_at::DATE AS event_date, count(*) AS rows_before, count(*) FILTER (is_erased) AS rows_deleted,
       count(DISTINCT company_id) FILTER (is_erased) AS erased_companies, rows_before - rows_deleted AS rows_after
FROM marked
GROUP BY event_date
