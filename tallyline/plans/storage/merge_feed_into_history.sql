WITH added AS (
    SELECT * EXCLUDE (record_id, delivery_id, received_at) FROM usage_feed
    EXCEPT
    SELECT * FROM usage_events
)
SELECT created_at::DATE AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
FROM (SELECT created_at, false AS is_new FROM usage_events UNION ALL SELECT created_at, true FROM added)
GROUP BY event_date
