WITH expected(seq, target, sql_type) AS (
    VALUES (0, 'company_id', 'INTEGER'), (1, 'location_id', 'INTEGER'), (2, 'user_id', 'INTEGER'),
           (3, 'created_at', 'TIMESTAMP WITH TIME ZONE'),
           (4, 'product_area', 'VARCHAR'), (5, 'event_action', 'VARCHAR'), (6, 'device_os', 'VARCHAR')
)
SELECT 'task_a_init_dataframe' AS task, seq, 'expect_column_values_to_be_of_type' AS expectation_type, target,
       1::BIGINT AS element_count, (column_type IS DISTINCT FROM sql_type)::BIGINT AS unexpected_count,
       unexpected_count = 0 AS success
FROM expected
LEFT JOIN (DESCRIBE usage_events) ON column_name = target
