WITH checks(seq, expectation_type, target) AS (
    VALUES (0, 'expect_column_values_to_be_between', 'company_id'),
           (1, 'expect_column_values_to_be_between', 'location_id'),
           (2, 'expect_column_values_to_be_between', 'user_id'),
           (3, 'expect_column_values_to_be_between', 'created_at'),
           (4, 'expect_column_values_to_be_between', 'created_at'),
           (5, 'expect_compound_columns_to_be_unique', 'user_id,created_at')
),
events AS (
    SELECT *, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS time_text FROM usage_events
),
offenders(seq, id, moment, parts) AS (
    SELECT 0, company_id, NULL, [company_id::VARCHAR] FROM events WHERE company_id <= 0
    UNION ALL
    SELECT 1, location_id, NULL, [location_id::VARCHAR] FROM events WHERE location_id < 0
    UNION ALL
    SELECT 2, user_id, NULL, [user_id::VARCHAR] FROM events WHERE user_id < -1
    UNION ALL
    SELECT 3, NULL, created_at, [time_text] FROM events WHERE created_at < '2024-01-01' OR created_at >= '2024-07-01'
    UNION ALL
    SELECT 4, NULL, created_at, [time_text] FROM events WHERE created_at > '2030-01-01'
    UNION ALL
    SELECT 5, user_id, created_at, [user_id::VARCHAR, time_text]
    FROM events
    WHERE user_id IS NOT NULL OR created_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id, created_at) > 1
)
SELECT 'usage_events' AS task, seq, expectation_type, target,
       row_number() OVER (
            PARTITION BY seq ORDER BY count(*) DESC, id NULLS FIRST, moment NULLS FIRST
        )::INTEGER AS place,
       to_json(parts)::VARCHAR AS offending_value, count(*) AS offending_rows
FROM offenders
JOIN checks USING (seq)
GROUP BY seq, expectation_type, target, id, moment, parts
QUALIFY place <= 20
