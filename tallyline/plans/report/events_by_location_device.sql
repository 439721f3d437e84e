SELECT location_id, device_os, count(*) AS total_events
FROM usage_events
GROUP BY ALL
