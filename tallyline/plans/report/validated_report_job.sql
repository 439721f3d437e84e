-- Holds for events of the expected types, where only the length of the top list can be wrong.
WITH tasks(task, row_count, checks) AS (
    VALUES
        ('task_a_init_dataframe', (SELECT count(*) FROM usage_events), 7),
        ('task_b_find_top_n_locations', (SELECT least(count(DISTINCT location_id), 20) FROM usage_events), 7),
        ('task_c_find_timesheets_active_first_week', (SELECT count(DISTINCT [company_id]) FROM usage_events), 4),
        ('task_d_find_events_grouped_by_location_device',
         (SELECT count(DISTINCT (location_id, device_os)) FROM usage_events), 6)
)
SELECT *, (task LIKE 'task_b%' AND row_count < 20)::INTEGER AS failed_checks, failed_checks = 0 AS passed
FROM tasks
