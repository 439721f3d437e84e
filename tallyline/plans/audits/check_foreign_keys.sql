WITH checks (task, target, listed_in) AS (
    VALUES ('usage_events', 'company_id', 'companies'),
           ('usage_feed', 'company_id', 'companies'),
           ('usage_feed', 'delivery_id', 'deliveries'),
           ('usage_export', 'company_id', 'companies'),
           ('report_requests', 'company_id', 'companies')
), used (task, target, id) AS (
    SELECT 'usage_events', 'company_id', company_id FROM usage_events
    UNION ALL SELECT 'usage_feed', 'company_id', company_id FROM usage_feed
    UNION ALL SELECT 'usage_feed', 'delivery_id', delivery_id FROM usage_feed
    UNION ALL SELECT 'usage_export', 'company_id', company_id FROM usage_export
    UNION ALL SELECT 'report_requests', 'company_id', company_id FROM report_requests
), listed (listing, known_id) AS (
    SELECT 'companies', company_id FROM companies
    UNION SELECT 'deliveries', delivery_id FROM deliveries
)
SELECT task, target, listed_in,
       count(id) AS element_count,
       count(id) FILTER (known_id IS NULL) AS unexpected_count,
       count(DISTINCT id) FILTER (known_id IS NULL) AS unknown_ids,
       unexpected_count = 0 AS success
FROM checks
LEFT JOIN used USING (task, target)
LEFT JOIN listed ON listing = listed_in AND known_id = id
GROUP BY task, target, listed_in
