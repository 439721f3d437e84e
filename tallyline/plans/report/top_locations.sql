SELECT location_id, count(*) AS total_count
FROM usage_events
WHERE location_id IS NOT NULL
GROUP BY ALL
ORDER BY total_count DESC, location_id
LIMIT 20
