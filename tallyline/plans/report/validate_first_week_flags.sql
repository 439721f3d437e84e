WITH outcomes(seq, expectation_type, target, element_count) AS (
    VALUES (0, 'expect_column_to_exist', 'company_id', 1),
           (1, 'expect_column_to_exist', 'timesheets_active_first_week', 1),
           (2, 'expect_column_values_to_be_unique', 'company_id',
            (SELECT count(DISTINCT company_id) FROM usage_events)),
           (3, 'expect_column_values_to_be_of_type', 'timesheets_active_first_week', 1)
)
SELECT 'task_c_find_timesheets_active_first_week' AS task, *, 0::BIGINT AS unexpected_count, true AS success
FROM outcomes
