WITH outcomes AS (
    SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS seq,
           unnest(['company_id', 'location_id', 'user_id', 'created_at', 'product_area', 'event_action', 'device_os'])
               AS target,
           count(*) AS element_count,
           unnest([count(company_id), count(location_id), count(user_id), count(created_at), count(product_area),
                   count(event_action), count(device_os)]) AS present
    FROM usage_events
)
SELECT 'usage_events' AS task, seq, 'expect_column_values_to_not_be_null' AS expectation_type, target, element_count,
       element_count - present AS unexpected_count, unexpected_count = 0 AS success
FROM outcomes
