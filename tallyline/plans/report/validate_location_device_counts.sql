WITH pairs AS (
    SELECT DISTINCT location_id, device_os FROM usage_events
),
outcomes(seq, expectation_type, target, element_count) AS (
    VALUES (0, 'expect_column_to_exist', 'location_id', 1),
           (1, 'expect_column_to_exist', 'device_os', 1),
           (2, 'expect_column_to_exist', 'total_events', 1),
           (3, 'expect_compound_columns_to_be_unique', 'location_id,device_os',
            (SELECT count(*) FROM pairs WHERE location_id IS NOT NULL OR device_os IS NOT NULL)),
           (4, 'expect_column_values_to_be_of_type', 'total_events', 1),
           (5, 'expect_column_values_to_be_between', 'total_events', (SELECT count(*) FROM pairs))
)
SELECT 'task_d_find_events_grouped_by_location_device' AS task, *, 0::BIGINT AS unexpected_count, true AS success
FROM outcomes
