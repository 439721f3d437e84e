WITH filings AS (
    SELECT location_id, company_id, count(*) AS events,
           row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, company_id) AS place
    FROM usage_events
    WHERE location_id IS NOT NULL AND company_id IS NOT NULL
    GROUP BY location_id, company_id
)
SELECT location_id, count(*) AS companies, sum(events)::BIGINT AS total_events,
       min(company_id) FILTER (place = 1) AS main_company_id, (sum(events) FILTER (place > 1))::BIGINT AS stray_events
FROM filings
GROUP BY location_id
HAVING count(*) > 1
