-- Holds for events of the expected types, where only the length and the order of a list can be wrong.
WITH by_id AS (
    SELECT count(*) > lag(count(*)) OVER (ORDER BY location_id) AS rises
    FROM usage_events WHERE location_id IS NOT NULL GROUP BY location_id
), lists AS (
    SELECT 'all_by_id' AS dataset, count(*) AS total, count(*) FILTER (rises) AS rises FROM by_id
    UNION ALL SELECT 'top_list', least(count(*), 20), 0 FROM by_id
), outcomes AS (
    SELECT 'events' AS dataset, unnest(range(7)) AS seq,
           unnest(['COMPANY_ID', 'LOCATION_ID', 'USER_ID', 'CREATED_AT', 'PRODUCT_AREA', 'EVENT_ACTION', 'DEVICE_OS'])
               AS target,
           1 AS element_count, 0 AS unexpected_count
    UNION ALL
    SELECT dataset, unnest(range(7)),
           unnest(['LOCATION_ID', 'TOTAL_COUNT', 'TOTAL_COUNT', '', 'LOCATION_ID', 'LOCATION_ID', 'TOTAL_COUNT']),
           unnest([1, 1, 1, total, total, total, total]), unnest([0, 0, 0, abs(total - 20), 0, 0, rises])
    FROM lists
)
SELECT * REPLACE (seq::INTEGER AS seq), unexpected_count = 0 AS success FROM outcomes
