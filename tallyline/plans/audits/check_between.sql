WITH outcomes(seq, target, element_count, inside) AS (
    SELECT 0, 'company_id', count(company_id), count(*) FILTER (company_id > 0) FROM usage_events
    UNION ALL
    SELECT 1, 'location_id', count(location_id), count(*) FILTER (location_id >= 0) FROM usage_events
    UNION ALL
    SELECT 2, 'user_id', count(user_id), count(*) FILTER (user_id BETWEEN -1 AND 2147483647) FROM usage_events
    UNION ALL
    SELECT 3, 'created_at', count(created_at),
        count(*) FILTER (created_at >= '2024-01-01' AND created_at < '2024-07-01')
    FROM usage_events
    UNION ALL
    SELECT 4, 'created_at', count(created_at), count(*) FILTER (created_at <= '2030-01-01') FROM usage_events
)
SELECT 'usage_events' AS task, seq, 'expect_column_values_to_be_between' AS expectation_type, target, element_count,
       element_count - inside AS unexpected_count, unexpected_count = 0 AS success
FROM outcomes
