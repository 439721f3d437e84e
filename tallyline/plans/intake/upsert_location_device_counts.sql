SELECT location_id, device_os, count(*) FILTER (record_id IS NULL) AS initial_events, count(*) AS total_events
FROM (FROM usage_events UNION ALL BY NAME FROM usage_feed)
GROUP BY ALL
