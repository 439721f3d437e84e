-- Holds for events of the expected types and an export whose types have drifted.
WITH sizes AS (
    SELECT count(*) AS events, count(DISTINCT location_id) >= 20 AS full_list,
           count(DISTINCT [company_id]) AS companies, count(DISTINCT (location_id, device_os)) AS pairs
    FROM usage_events
)
SELECT 'usage_events' AS input_name, unnest(['a', 'b', 'c', 'd']) AS task,
       unnest(if(full_list, ['passed', 'passed', 'passed', 'passed'], ['passed', 'failed', 'skipped', 'skipped']))
           AS outcome,
       unnest(if(full_list, [events, 20, companies, pairs], [events])) AS row_count
FROM sizes
UNION ALL
SELECT 'usage_export', unnest(['a', 'b', 'c', 'd']), unnest(['failed', 'skipped', 'skipped', 'skipped']), NULL
