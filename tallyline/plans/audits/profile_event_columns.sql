WITH profiles(column_name, present, distinct_count, min_value, max_value, max_length) AS (
    SELECT 'company_id', count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR, NULL
    FROM (SELECT company_id AS v FROM usage_events)
    UNION ALL
    SELECT 'location_id', count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR, NULL
    FROM (SELECT location_id AS v FROM usage_events)
    UNION ALL
    SELECT 'user_id', count(v), count(DISTINCT v), min(v)::VARCHAR, max(v)::VARCHAR, NULL
    FROM (SELECT user_id AS v FROM usage_events)
    UNION ALL
    SELECT 'created_at', count(v), count(DISTINCT v), strftime(min(v), '%Y-%m-%d %H:%M:%S.%f'),
           strftime(max(v), '%Y-%m-%d %H:%M:%S.%f'), NULL
    FROM (SELECT created_at AS v FROM usage_events)
    UNION ALL
    SELECT 'product_area', count(v), count(DISTINCT v), min(v), max(v), max(length(v))
    FROM (SELECT product_area AS v FROM usage_events)
    UNION ALL
    SELECT 'event_action', count(v), count(DISTINCT v), min(v), max(v), max(length(v))
    FROM (SELECT event_action AS v FROM usage_events)
    UNION ALL
    SELECT 'device_os', count(v), count(DISTINCT v), min(v), max(v), max(length(v))
    FROM (SELECT device_os AS v FROM usage_events)
)
SELECT column_name, (SELECT count(*) FROM usage_events) AS total_rows,
       (SELECT count(*) FROM usage_events) - present AS null_count, distinct_count, min_value, max_value,
       max_length::INTEGER AS max_length
FROM profiles
