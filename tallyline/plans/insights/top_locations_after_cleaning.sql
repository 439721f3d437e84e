WITH clean AS (
    SELECT location_id, count(*) AS events
    FROM (SELECT DISTINCT * FROM usage_events)
    WHERE company_id > 0 AND location_id > 0 AND coalesce(user_id > 0, true) AND created_at IS NOT NULL
    GROUP BY location_id
), counts AS (
    SELECT location_id, count(*) AS total_count, coalesce(any_value(events), 0) AS clean_count
    FROM usage_events LEFT JOIN clean USING (location_id)
    WHERE location_id IS NOT NULL
    GROUP BY location_id
), ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY total_count DESC, location_id)::INT AS as_stored,
           row_number() OVER (ORDER BY clean_count DESC, location_id)::INT AS cleaned
    FROM counts
)
SELECT location_id, total_count, clean_count,
       CASE WHEN as_stored <= 20 THEN as_stored END AS place,
       CASE WHEN cleaned <= 20 AND clean_count > 0 THEN cleaned END AS clean_place
FROM ranked
WHERE place IS NOT NULL OR clean_place IS NOT NULL
