WITH top AS (
    SELECT location_id, row_number() OVER (ORDER BY count(*) DESC, location_id)::INTEGER AS place,
           count(*) AS location_events
    FROM usage_events
    WHERE location_id IS NOT NULL
    GROUP BY location_id
    QUALIFY place <= 20
)
SELECT location_id,
    translate(trim(device_os, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device,
       place, count(*) AS total_events, count(*) / location_events AS location_share
FROM usage_events
JOIN top USING (location_id)
GROUP BY location_id, device, place, location_events
