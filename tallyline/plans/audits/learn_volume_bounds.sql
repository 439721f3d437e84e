WITH history AS (
    SELECT day, (SELECT count(*) FROM usage_events WHERE created_at::DATE = day::DATE) AS events
    FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days(day)
),
bounds AS (
    SELECT dayofweek(day) AS weekday, avg(events) AS expected_events,
           avg(events) - 3 * stddev_samp(events) AS lower_bound, avg(events) + 3 * stddev_samp(events) AS upper_bound
    FROM history
    GROUP BY weekday
),
watched AS (
    SELECT day::DATE AS event_date, (SELECT count(*) FROM usage_feed WHERE created_at::DATE = day::DATE) AS total_events
    FROM generate_series(DATE '2024-07-01', DATE '2024-08-11', INTERVAL 1 DAY) AS days(day)
)
SELECT event_date, total_events, expected_events, lower_bound, upper_bound,
       total_events BETWEEN lower_bound AND upper_bound AS success
FROM watched
JOIN bounds ON weekday = dayofweek(event_date)
