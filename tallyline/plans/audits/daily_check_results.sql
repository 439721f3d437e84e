WITH events AS (
    SELECT *, user_id IS NOT NULL OR created_at IS NOT NULL AS has_key,
           count(*) OVER (PARTITION BY user_id, created_at) AS copies
    FROM usage_events
),
outcomes AS (
    SELECT created_at::DATE AS event_date,
           unnest([0, 1, 2, 3]) AS seq,
           unnest(['company_id', 'location_id', 'user_id', 'user_id,created_at']) AS target,
           unnest([count(*), count(*), count(user_id), count(*) FILTER (has_key)]) AS element_count,
           unnest([count(*) - count(company_id), count(*) - count(location_id), count(*) FILTER (user_id <= 0),
                   count(*) FILTER (has_key AND copies > 1)]) AS unexpected_count
    FROM events
    GROUP BY event_date
)
SELECT *, unexpected_count = 0 AS success
FROM outcomes
