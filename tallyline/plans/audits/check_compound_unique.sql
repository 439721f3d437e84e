WITH checks(task, seq, target) AS (
    VALUES ('usage_events', 0, 'location_id,device_os'),
           ('usage_events', 1, 'user_id,created_at'),
           ('usage_events', 2, 'company_id,location_id,user_id,created_at,product_area,event_action,device_os'),
           ('usage_feed', 0, 'delivery_id,record_id')
),
events AS (
    SELECT COLUMNS(*)::VARCHAR FROM usage_events
),
combinations(task, seq, parts) AS (
    SELECT 'usage_events', 0, [location_id, device_os] FROM events
    UNION ALL SELECT 'usage_events', 1, [user_id, created_at] FROM events
    UNION ALL SELECT 'usage_events', 2, list_value(*COLUMNS(*)) FROM events
    UNION ALL SELECT 'usage_feed', 0, [delivery_id::VARCHAR, record_id::VARCHAR] FROM usage_feed
),
elements AS (
    SELECT task, seq, count(*) OVER (PARTITION BY task, seq, parts) AS copies
    FROM combinations
    WHERE list_count(parts) > 0
)
SELECT task, seq, 'expect_compound_columns_to_be_unique' AS expectation_type, target, count(copies) AS element_count,
       count(*) FILTER (copies > 1) AS unexpected_count, unexpected_count = 0 AS success
FROM checks
LEFT JOIN elements USING (task, seq)
GROUP BY task, seq, target
