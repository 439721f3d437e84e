SELECT product_area, event_action, device_os, count(*) AS total_events
FROM usage_events
GROUP BY ALL
HAVING count(*) >= 10
