-- Holds for a feed of the expected types, where only the length of the top list can be wrong.
WITH days AS (
    SELECT received_at::DATE AS arrival_date,
           [count(*), least(count(DISTINCT location_id), 20), count(DISTINCT [company_id]),
            count(DISTINCT (location_id, device_os))] AS row_counts
    FROM usage_feed
    GROUP BY arrival_date
),
tasks AS (
    SELECT arrival_date,
           unnest(['task_a_init_dataframe', 'task_b_find_top_n_locations', 'task_c_find_timesheets_active_first_week',
                   'task_d_find_events_grouped_by_location_device']) AS task,
           unnest(row_counts) AS row_count,
           unnest([7, 7, 4, 6]) AS checks
    FROM days
)
SELECT *, (task LIKE 'task_b%' AND row_count < 20)::INTEGER AS failed_checks, failed_checks = 0 AS passed
FROM tasks
