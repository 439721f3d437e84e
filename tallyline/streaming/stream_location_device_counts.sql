SELECT location_id, device_os, count(*) AS total_events, max(received_at) AS last_received_at
FROM usage_feed
GROUP BY ALL
