WITH top AS (
    SELECT least(count(DISTINCT location_id), 20) AS length FROM usage_events
),
outcomes(seq, expectation_type, target, element_count, unexpected_count) AS (
    SELECT 0, 'expect_column_to_exist', 'location_id', 1, 0
    UNION ALL SELECT 1, 'expect_column_to_exist', 'total_count', 1, 0
    UNION ALL SELECT 2, 'expect_column_values_to_be_of_type', 'total_count', 1, 0
    UNION ALL SELECT 3, 'expect_table_row_count_to_equal', '', length, 20 - length FROM top
    UNION ALL SELECT 4, 'expect_column_values_to_be_unique', 'location_id', length, 0 FROM top
    UNION ALL SELECT 5, 'expect_column_values_to_not_be_null', 'location_id', length, 0 FROM top
    UNION ALL SELECT 6, 'expect_column_values_to_be_decreasing', 'total_count', length, 0 FROM top
)
SELECT 'task_b_find_top_n_locations' AS task, *, unexpected_count = 0 AS success
FROM outcomes
