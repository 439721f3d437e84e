WITH expected(position, target, sql_type) AS (
    VALUES (0, 'company_id', 'INTEGER'), (1, 'location_id', 'INTEGER'), (2, 'user_id', 'INTEGER'),
           (3, 'created_at', 'TIMESTAMP WITH TIME ZONE'),
           (4, 'product_area', 'VARCHAR'), (5, 'event_action', 'VARCHAR'), (6, 'device_os', 'VARCHAR')
),
outcomes AS (
    SELECT unnest([2 * position, 2 * position + 1]) AS seq,
           unnest(['expect_column_to_exist', 'expect_column_values_to_be_of_type']) AS expectation_type,
           target, 1::BIGINT AS element_count,
           unnest([column_name IS NULL, column_type IS DISTINCT FROM sql_type])::BIGINT AS unexpected_count
    FROM expected
    LEFT JOIN (DESCRIBE usage_export) ON column_name = target
)
SELECT 'usage_export' AS task, *, unexpected_count = 0 AS success
FROM outcomes
