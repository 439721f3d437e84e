SELECT location_id, device_os, count(*) AS total_events
FROM usage_events
WHERE created_at::DATE BETWEEN '2024-03-01' AND '2024-03-31'
GROUP BY ALL
