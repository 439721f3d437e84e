WITH RECURSIVE locations AS (
    SELECT location_id, count(*) AS events FROM usage_events WHERE location_id > 0 GROUP BY location_id
),
staff AS (
    SELECT DISTINCT user_id, location_id FROM usage_events WHERE location_id > 0 AND user_id > 0
),
labels(location_id, group_id) USING KEY (location_id) AS (
    SELECT location_id, location_id FROM locations
    UNION ALL
    SELECT staff.location_id, min(offer)
    FROM (SELECT user_id, min(group_id) AS offer FROM labels JOIN staff USING (location_id) GROUP BY user_id)
    JOIN staff USING (user_id)
    JOIN recurring.labels AS known ON known.location_id = staff.location_id
    WHERE offer < known.group_id
    GROUP BY staff.location_id
)
SELECT location_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_locations,
       sum(events) OVER (PARTITION BY group_id)::BIGINT AS group_events
FROM locations
JOIN labels USING (location_id)
