SELECT created_at::DATE AS event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, location_id)::INTEGER AS place,
       location_id, count(*) AS total_count
FROM usage_feed
WHERE location_id IS NOT NULL AND received_at <= created_at + INTERVAL 24 HOURS
GROUP BY event_date, location_id
QUALIFY place <= 20
