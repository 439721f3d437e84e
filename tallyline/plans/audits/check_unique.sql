WITH checks(task, seq, target) AS (
    VALUES ('usage_events', 0, 'user_id'), ('usage_events', 1, 'created_at'), ('usage_events', 2, 'event_action'),
           ('usage_feed', 0, 'record_id'), ('usage_export', 0, 'line_no')
),
cells(target, cell) AS (
    SELECT 'user_id', user_id::VARCHAR FROM usage_events
    UNION ALL SELECT 'created_at', epoch_us(created_at)::VARCHAR FROM usage_events
    UNION ALL SELECT 'event_action', event_action FROM usage_events
    UNION ALL SELECT 'record_id', record_id::VARCHAR FROM usage_feed
    UNION ALL SELECT 'line_no', line_no::VARCHAR FROM usage_export
),
elements AS (
    SELECT target, count(*) OVER (PARTITION BY target, cell) AS copies FROM cells WHERE cell IS NOT NULL
)
SELECT task, seq, 'expect_column_values_to_be_unique' AS expectation_type, target, count(copies) AS element_count,
       count(*) FILTER (copies > 1) AS unexpected_count, unexpected_count = 0 AS success
FROM checks
LEFT JOIN elements USING (target)
GROUP BY task, seq, target
